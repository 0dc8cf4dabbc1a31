from collections import Counter

from airside.llm.repeated_rows import number_copies
from tests.llm.samples import documents


def test_numbers_duplicates_only_for_hot_keys(spark, small_limits):
    hot_key_counts = {(1, "often"): 9, (1, "once"): 1, (None, None): 5}
    rows = [
        *Counter(hot_key_counts).elements(),
        (2, "twice"),
        (2, "twice"),
        (3, "often"),
    ]
    actual = number_copies(
        documents(spark, rows).select("doc_id", "text"), crowd=2
    ).collect()
    expected = [
        (*row, copy_index)
        for row, count in hot_key_counts.items()
        for copy_index in range(count)
    ]
    expected += [(2, "twice", None), (2, "twice", None), (3, "often", None)]
    assert Counter(map(tuple, actual)) == Counter(expected)
