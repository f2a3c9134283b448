"""Helpers for controlling and inspecting query plans."""

import contextlib
import io

from tripmart.operators.joins import BROADCAST_BYTES_SETTING, ROWS_PER_SALT_SETTING

# Force the large-table code paths: disable broadcast joins and treat most keys as skewed.
FORCE_LARGE_TABLE_CONF = {
    BROADCAST_BYTES_SETTING: "-1",
    ROWS_PER_SALT_SETTING: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def capture_explain(df, mode):
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return capture_explain(df, "simple").split("== Initial Plan ==")[0]
