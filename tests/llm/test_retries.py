"""Test that operators that write files or number rows produce the same results when tasks are retried."""

import multiprocessing
from concurrent.futures import ProcessPoolExecutor
from datetime import UTC, datetime
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import functions as F

from cytolake.llm import packing, queries, sharding, warc
from cytolake.runtime import create_local_dataframe, materialize
from cytolake.session import get_session
from tests.llm.made_up import DOCS_SCHEMA, prose


def collect_outputs(docs, folder):
    captured_at = datetime(2024, 1, 1, tzinfo=UTC)
    pages = docs.selectExpr(
        "doc_id AS page_id", "string(doc_id) AS url", "text AS html"
    )
    index = warc.write_archives(
        pages, folder, max_file_bytes=2000, captured_at=captured_at
    )
    results = {
        "records": warc.read_records(index, folder),
        "pieces": packing.pack_documents(
            docs, queries.PACKING_TOKENIZER, end_id=1, max_tokens=48, n_open=3
        ),
        "shards": sharding.assign_shards(
            docs, F.length("text"), F.col("text"), F.col("doc_id"), n_shards=4
        ),
    }
    rows = {
        name: sorted(map(repr, result.collect())) for name, result in results.items()
    }
    return rows | {
        "archives": sorted(path.name for path in Path(folder).glob("*.warc.gz"))
    }


def with_and_without_failures(folder):
    """Return baseline and retried outputs. Run in a separate process, as enabling retries requires a new session."""
    spark_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = get_session("local[2,2]", spark_conf)
    spark.sparkContext.setLogLevel("OFF")

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            Path(folder, f"failed-{TaskContext.get().taskAttemptId()}").touch()
            raise ConnectionError("lost on purpose")

    try:
        docs = materialize(
            create_local_dataframe(
                spark,
                [(seed, prose(seed % 70, 20)) for seed in range(100)],
                DOCS_SCHEMA,
            )
        )
        return collect_outputs(docs, f"{folder}/calm"), collect_outputs(
            docs.mapInArrow(fail_first_attempt, docs.schema), f"{folder}/rough"
        )
    finally:
        spark.stop()


def test_task_retries_do_not_change_results(tmp_path):
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        baseline, retried = pool.submit(
            with_and_without_failures, str(tmp_path)
        ).result()
    assert len(list(tmp_path.glob("failed-*"))) >= 6
    assert len(baseline["records"]) == len(baseline["shards"]) == 100
    assert retried == baseline
