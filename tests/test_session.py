"""Test that job defaults never override session options set by the user."""

from doorstep.session import apply_default_options

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_options_do_not_leak_between_jobs(spark):
    session = spark.newSession()
    apply_default_options(session)
    default_value = session.conf.get(ARROW_BATCH_BYTES_KEY)
    apply_default_options(session, {ARROW_BATCH_BYTES_KEY: "12345"})
    assert session.conf.get(ARROW_BATCH_BYTES_KEY) == "12345"
    apply_default_options(session)
    assert session.conf.get(ARROW_BATCH_BYTES_KEY) == default_value


def test_preserves_user_options_set_before_or_after_a_job(spark):
    fresh_session = spark.newSession()
    configured_session = spark.newSession()
    apply_default_options(configured_session)
    for session in (fresh_session, configured_session):
        session.conf.set(ARROW_BATCH_BYTES_KEY, "777")
        apply_default_options(session)
        apply_default_options(session, {ARROW_BATCH_BYTES_KEY: "12345"})
        assert session.conf.get(ARROW_BATCH_BYTES_KEY) == "777"
