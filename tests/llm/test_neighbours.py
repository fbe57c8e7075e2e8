import os
import random

from candlemill.llm import repeat_index
from candlemill.llm.corpus import stored
from candlemill.llm.neighbours import range_minima, with_neighbour_stats
from tests.llm.support import documents, generate_text
from tests.support import override_spark_conf

COALESCE_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.enabled"


def test_runs_and_common_prefixes_span_range_partitions(spark):
    rng = random.Random(1)
    values = [(bytes(rng.choices(b"\0a\xff", [1, 9, 1], k=4)), n) for n in range(300)]
    with override_spark_conf(spark, COALESCE_PARTITIONS_SETTING, "false"):
        df = spark.createDataFrame(values, "value binary, id long")
        actual = (
            with_neighbour_stats(df, "id", stored, lead=2, width=2)
            .orderBy("position")
            .collect()
        )
    sorted_values, ids = zip(*sorted(values))
    assert [(row.position, row.id) for row in actual] == list(enumerate(ids))
    for i, (row, value) in enumerate(zip(actual, sorted_values)):
        previous = sorted_values[i - 1] if i else b""
        assert row.common == len(os.path.commonprefix([previous, value]))
        assert row.equal_before == sorted_values[:i].count(value)
        assert row.alike_before == sum(
            other[:2] == value[:2] for other in sorted_values[:i]
        )
        assert row.may_tie or sorted_values.count(value) == 1
        if row.alike_before and not row.equal_before:
            assert (
                row.own
                == int.from_bytes(value[2:])
                == int.from_bytes(previous[2:]) + row.gap
            )


def test_range_minima_match_brute_force(spark):
    rng, n_slots = random.Random(2), 20_000
    values = {slot: rng.randrange(10**6) for slot in rng.sample(range(n_slots), 3_000)}
    lower_bounds = [rng.randrange(n_slots) for _ in range(200)]
    ranges = [
        (n, low, min(low + 2 ** (n % 16), n_slots))
        for n, low in enumerate(lower_bounds)
    ]
    minima_df = range_minima(
        spark.createDataFrame(ranges, "id long, low long, high long"),
        spark.createDataFrame(list(values.items()), "slot long, value long"),
        n_slots,
    )
    values_by_range = {
        n: [values[slot] for slot in values if low <= slot < high]
        for n, low, high in ranges
    }
    assert dict(minima_df.collect()) == {
        n: min(subset) for n, subset in values_by_range.items() if subset
    }


def test_only_tied_suffixes_are_sorted_again(spark, monkeypatch):
    passage = generate_text(0, 40)
    sort_row_counts = []
    texts = [
        f"{delimiter}{passage}{delimiter}" for delimiter in map(chr, range(33, 123))
    ] + ["ab" * 90] * 2
    dataframe_cls = type(spark.range(0))
    original_repartition = dataframe_cls.repartitionByRange

    def repartition_spy(df, *sort_keys):
        sort_row_counts.append(df.count())
        return original_repartition(df, *sort_keys)

    monkeypatch.setattr(dataframe_cls, "repartitionByRange", repartition_spy)
    with override_spark_conf(spark, COALESCE_PARTITIONS_SETTING, "false"):
        suffixes_df, _ = repeat_index.index_repeats(documents(spark, texts))
    suffix_rows = (
        suffixes_df.orderBy("slot").select("slot", "doc_id", "start").collect()
    )
    suffixes = [
        (texts[doc_id].encode()[start:], doc_id) for _, doc_id, start in suffix_rows
    ]
    assert suffixes == sorted(suffixes) and [slot for slot, *_ in suffix_rows] == list(
        range(172)
    )
    assert sort_row_counts[0] == 172 and max(sort_row_counts[1:]) <= 82
