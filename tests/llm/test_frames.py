"""Test the DataFrame helpers shared by the corpus operators."""

import pytest

from strata.llm.frames import with_prefix_sum
from tests.llm.support import table
from tests.support import values


@pytest.mark.parametrize("keys", [[], ["kind"]])
def test_prefix_sum_accumulates_across_buckets_and_gaps(spark, keys):
    rows = [(pos % 2, pos, pos * 7 % 5) for pos in [*range(11), 30, 31, 100]]
    result_df = with_prefix_sum(
        table(spark, rows, "kind int, place int, n int"),
        "before",
        "n",
        "place",
        keys,
        run=4,
    )
    assert values(result_df, "place", "before") == [
        (
            pos,
            sum(
                n
                for other_kind, other_pos, n in rows
                if other_pos < pos and (other_kind == kind or not keys)
            ),
        )
        for kind, pos, _ in rows
    ]
