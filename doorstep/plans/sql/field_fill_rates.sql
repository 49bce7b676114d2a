SELECT field_name, count(*) AS raw_rows, count(nullif(content, '')) AS filled,
    filled / raw_rows AS fill_rate, count(DISTINCT nullif(content, '')) AS distinct_values,
    max(length(nullif(content, ''))) AS longest, avg(length(nullif(content, ''))) AS mean_length
FROM {raw_fields} GROUP BY field_name
