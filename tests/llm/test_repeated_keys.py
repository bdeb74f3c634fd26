from collections import Counter

import numpy as np
import pytest

from hazecast.llm.arrays import mix64
from hazecast.llm.repeated_keys import _partition_entries, find_repeated_keys
from tests.support import collect_sorted


@pytest.mark.parametrize("fan_out_bits", [12, 2])
def test_finds_all_repeated_keys_with_single_or_multiple_shuffles(spark, fan_out_bits):
    def compute_keys(ids):
        return np.where(ids % 3 == 0, -1, np.where(ids % 50 == 1, ids + 1, ids))

    def make_entries(batch):
        ids = batch["doc_id"].to_numpy()
        return [mix64(compute_keys(ids)), ids]

    docs = spark.range(6000, numPartitions=8).selectExpr("id AS doc_id", "'' AS text")
    actual = find_repeated_keys(
        docs, make_entries, ["id"], 6000, bucket_bits=8, fan_out_bits=fan_out_bits
    )
    actual = {doc_id for (doc_id,) in collect_sorted(actual, "id")}

    keys = compute_keys(np.arange(6000)).tolist()
    counts = Counter(keys)
    expected = {doc_id for doc_id, key in enumerate(keys) if counts[key] > 1}
    assert expected <= actual
    assert len(actual) <= len(expected) + 6


def test_each_task_sends_only_two_entries_of_hot_key_to_its_bucket():
    entry_counts = Counter()
    for task in range(10):
        partitions = _partition_entries(
            np.stack([np.full(500, 5 << 8), 500 * task + np.arange(500)]), shift=8
        )
        entry_counts.update(dict(zip(partitions["route"], partitions["n_entries"])))
    assert entry_counts.pop(5) == 20
    assert list(entry_counts.values()) == [498] * 10
