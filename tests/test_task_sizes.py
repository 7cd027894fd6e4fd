"""What one task gets to hold, on rows made up for the test."""

from sluice.session import PARTITIONS_CONF, SPLIT_CONF, size_tasks


def test_landed_lines_are_dealt_to_more_tasks_unless_the_session_says_otherwise(spark):
    own, usual = spark.newSession(), spark.newSession()
    own.conf.set(SPLIT_CONF, "64m")
    own.conf.set(PARTITIONS_CONF, "12")
    for session in (own, usual):
        size_tasks(session)
    assert [own.conf.get(c) for c in (SPLIT_CONF, PARTITIONS_CONF)] == ["64m", "12"]
    assert [usual.conf.get(c) for c in (SPLIT_CONF, PARTITIONS_CONF)] == ["16m", "400"]
