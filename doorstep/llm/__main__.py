"""Run a corpus job from the command line: ``python -m doorstep.llm JOB DATA``."""

from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from doorstep.cli import main
from doorstep.jobs import discover_jobs
from doorstep.llm import jobs


@wraps(jobs.pseudonymised_texts)
def _pseudonymise_with_secret_key(spark: SparkSession, data_dir: str) -> DataFrame:
    if not spark.conf.get(jobs.KEY_OPTION, None):
        raise SystemExit(
            f"Set {jobs.KEY_OPTION}, or anyone could reverse the pseudonyms"
        )
    return jobs.pseudonymised_texts(spark, data_dir)


COMMANDS = discover_jobs(jobs) | {"pseudonymised_texts": _pseudonymise_with_secret_key}

if __name__ == "__main__":
    main(jobs=COMMANDS)
