import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from codeweft.llm.batches import flatten_list_array
from codeweft.llm.sharing import HOT_KEY_THRESHOLD, KeyOccurrences, count_shared_keys
from tests.llm.support import table
from tests.support import to_sorted_rows


def test_shared_key_counts_match_reference(spark):
    rng = random.Random(1)
    input_rows = [
        (
            holder,
            holder // 4,
            sorted({0, *(int(2 ** rng.uniform(0, 13)) for _ in range(20))}),
        )
        for holder in rng.sample(range(-200, 200), 400)
    ]
    holders_by_key = defaultdict(list)
    for holder, _, keys in input_rows:
        for key in keys:
            holders_by_key[key].append(holder)
    shared_counts = Counter()
    marked_counts = Counter()
    for key, holders in holders_by_key.items():
        if (
            len(holders) >= HOT_KEY_THRESHOLD
            or len({holder // 4 for holder in holders}) > 1
        ):
            shared_counts.update(holders)
            marked_counts.update(holders * (key % 2))

    def extract_occurrences(batch: pa.RecordBatch) -> KeyOccurrences:
        keys, lengths = flatten_list_array(batch["keys"])
        holders, labels = (
            np.repeat(batch[name].to_numpy(), lengths) for name in ("holder", "label")
        )
        return KeyOccurrences(keys, holders, labels, keys % 2 == 1)

    input_df = table(spark, "holder long, label long, keys array<long>", input_rows)
    result_df = count_shared_keys(input_df, "keys", extract_occurrences, keys=10**8)
    assert to_sorted_rows(result_df, "holder", "shared", "marked") == sorted(
        (holder, count, marked_counts[holder])
        for holder, count in shared_counts.items()
    )
