"""Properties of the rules over generated inputs."""

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlens.functions import amount, piece_count
from orderlens.operators.documents import order_records, parse_documents


def _brazilian(cents: int, group: str) -> str:
    whole, frac = divmod(cents, 100)
    digits = f"{whole:,}".replace(",", group)
    return f"{digits},{frac:02d}"


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=10**15), min_size=1, max_size=40), st.sampled_from([".", " ", ""]))
def test_amount_round_trip(spark, cents_list, group):
    texts = [f"OLD {_brazilian(c, group)} BRL" for c in cents_list]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.a for r in df.select("i", amount("t").alias("a")).orderBy("i").collect()]
    expected = []
    for c in cents_list:
        whole = c // 100
        if group == "" and whole >= 10**4:
            # no grouping: only the last four integer digits are read
            expected.append(Decimal(whole % 10**4) + Decimal(c % 100) / 100)
        else:
            expected.append(Decimal(c) / 100)
    assert got == expected


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=10**12), min_size=1, max_size=30))
def test_piece_count_round_trip(spark, counts):
    df = spark.createDataFrame([(i, f"{n} PCS 1,00") for i, n in enumerate(counts)], "i int, t string")
    assert [r.p for r in df.select("i", piece_count("t").alias("p")).orderBy("i").collect()] == counts


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="AOLDNEWPCSBRL0123456789,. \n*", max_size=80)), min_size=1, max_size=20))
def test_every_document_is_record_or_rejection(spark, texts):
    rows = [(i, 1, f"P{i}_X.pdf", t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, run_id long, file_name string, text string")
    recs = order_records(parse_documents(docs))
    assert recs.count() == len(texts)
    assert recs.where(F.col("change_type").isNull() == F.col("reject_reason").isNull()).count() == 0
    # the result does not depend on partitioning
    again = order_records(parse_documents(docs.repartition(3)))
    assert sorted(map(tuple, recs.collect())) == sorted(map(tuple, again.collect()))
