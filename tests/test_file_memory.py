"""Test that Python worker memory usage does not grow with the number of files written."""

import pytest

from kioskledger.storage import files
from kioskledger.storage.settings import default_setting

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture(autouse=True)
def unstated_batch_size(spark, configure):
    configure(BATCH_BYTES_SETTING, 1)
    spark.conf.unset(BATCH_BYTES_SETTING)


def test_write_files_limits_arrow_batch_size(spark, tmp_path, monkeypatch):
    original_pieces = files._pieces

    def check_batch_size(batch):
        if batch.nbytes > 5 * 2**20:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return batch

    monkeypatch.setattr(
        files,
        "_pieces",
        lambda batches: original_pieces(map(check_batch_size, batches)),
    )
    ids_df = spark.range(200, numPartitions=1)
    contents_df = ids_df.selectExpr(
        "string(id) AS path", "repeat(string(id % 10), 100000) AS content"
    )
    assert files.write_files(contents_df, str(tmp_path)) == 200
    assert all(
        (tmp_path / str(n)).read_text() == str(n % 10) * 100_000 for n in range(200)
    )
    assert spark.conf.get(BATCH_BYTES_SETTING, None) is None


def test_default_setting_spans_overlapping_contexts_and_respects_session_config(
    spark, configure
):
    first_context = default_setting(spark, BATCH_BYTES_SETTING, 1000)
    first_context.__enter__()
    with default_setting(spark, BATCH_BYTES_SETTING, 1000):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(BATCH_BYTES_SETTING) == "1000"
    assert spark.conf.get(BATCH_BYTES_SETTING, None) is None

    configure(BATCH_BYTES_SETTING, 2000)
    with default_setting(spark, BATCH_BYTES_SETTING, 1000):
        assert spark.conf.get(BATCH_BYTES_SETTING) == "2000"
    assert spark.conf.get(BATCH_BYTES_SETTING) == "2000"
