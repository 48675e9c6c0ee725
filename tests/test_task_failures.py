"""Test that output files are correct when write tasks fail before completing and are retried.

Task retries are configured on the SparkContext, so the job runs in a separate process.
"""

import subprocess
import sys
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import functions as F

from codeweft.layouts import Layout
from codeweft.session import start_session
from codeweft.storage.output import Output
from codeweft.storage.trees import TreeWriter
from tests.support import read_tree

LINES, FILES = 6000, 40


def write_with_task_failures(root: str) -> None:
    spark = start_session(
        "local[4, 3]",
        {"spark.sql.shuffle.partitions": "4", "spark.sql.adaptive.enabled": "false"},
    )
    for method_name in ("_write_partition", "_join_pieces"):

        def fail_first_attempt(
            writer, batches, original_method=getattr(TreeWriter, method_name)
        ):
            results = list(original_method(writer, batches))
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("the executor was lost before it could report back")
            yield from results

        setattr(TreeWriter, method_name, fail_first_attempt)
    lines_df = spark.range(LINES)
    path = F.expr(f"if(id % 2 = 0, 'big', string(id % {FILES}))")
    Output(spark, root).write_codelists(
        "tree", lines_df, Layout.plain(["id"]), path, ["id"]
    )


def test_task_retries_do_not_drop_or_duplicate_lines(out):
    result = subprocess.run(
        [sys.executable, "-m", __name__, str(out)],
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode == 0 and "the executor was lost" in result.stderr

    expected = {}
    for number in range(LINES):
        name = str(number % FILES) if number % 2 else "big"
        expected[name] = expected.get(name, "id\n") + f"{number}\n"
    assert read_tree(out / "tree") == expected


if __name__ == "__main__":
    write_with_task_failures(sys.argv[1])
