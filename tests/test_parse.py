"""Text that only looks right up to a line break, and repeated JSON keys."""

import pytest
from pyspark.sql import functions as F

from paylake.functions import json_lines, parse
from paylake.session import prepare


@pytest.mark.parametrize(
    "parser, text",
    [
        (parse.parse_int64, "12"),
        (parse.parse_amount, "12.50"),
        (parse.parse_landed_ts, "2026-03-05 10:00:00"),
        (parse.parse_log_timestamp, "2026-03-05T10:00:00Z"),
    ],
)
def test_a_final_line_break_does_not_parse(spark, parser, text):
    row = spark.range(1).select(parser(F.lit(text)).alias("good"), parser(F.lit(text + "\n")).alias("bad")).first()
    assert row.good is not None and row.bad is None


def test_repeated_keys_are_valid_and_the_last_counts(spark):
    prepare(spark)
    lines = ['{"status_code":200,"status_code":503}', '{"a":{"b":1,"b":2}}', '{"a":1}] , [{"b":2}', '{"a":[1]}', '{"a":1},{"b":2}']
    found = json_lines.decode_lines(spark.createDataFrame([(x,) for x in lines], "line string")).select("_d.*").collect()
    assert [r.ok for r in found] == [True, True, False, True, False] and found[0].status_code == 503
