from pyspark.sql import functions as F

from loglens.llm import fingerprints as fp
from loglens.llm.decontamination import contained_items


def words(*numbers):
    return " ".join(f"w{n}" for n in numbers)


def test_likeness_follows_the_true_overlap(spark):
    a, b = words(*range(4000)), words(*range(2000, 6000))
    part = words(*range(500, 900))
    df = spark.createDataFrame([(a, b, part)], "a string, b string, part string").select(*(fp.fingerprint(F.col(c)).alias(c) for c in ("a", "b", "part")))
    merged = fp.fingerprint(F.lit(a + " " + words(*range(3996, 6000))))
    row = df.select(fp.resemblance(df.a, df.b), fp.containment(df.part, df.a), fp.resemblance(fp.merge(df.a, df.b), merged)).first()
    assert abs(row[0] - 1 / 3) < 0.1 and row[1] == 1 and row[2] > 0.98


def test_short_and_empty_texts(spark):
    texts = [None, "", "one two", "ONE  two", "one two three"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").select("i", fp.fingerprint(F.col("text")).alias("s"))
    pairs = df.alias("a").join(df.withColumnsRenamed({"i": "j", "s": "t"}).alias("b"), F.expr("i < j"))
    got = {(r[0], r[1]): r[2] for r in pairs.select("i", "j", fp.resemblance(F.col("s"), F.col("t"))).collect()}
    assert got == {(i, j): float((i, j) in {(0, 1), (2, 3)}) for i in range(5) for j in range(i + 1, 5)}


def test_next_in_order_wraps(spark):
    ids = spark.createDataFrame([(i * 7,) for i in range(50)] + [(None,), (7,)], "id long")
    got = dict(fp.next_in_order(ids, "id").collect())
    assert got == {0: 343, **{i * 7: i * 7 - 7 for i in range(1, 50)}}


def test_items_are_found_in_long_documents(spark):
    long, short = words(*range(100, 140)), words(*range(300, 312))
    items = [(1, long), (2, short), (3, "too few words"), (4, None), (None, short), (2, short)]
    cut = words(*range(100, 134))  # 30 of 36 shingles
    less = words(*range(100, 130))  # 26 of 36 shingles
    noise = words(*range(1000, 9000))
    docs = [(1, f"{noise} {long.upper()}, {noise}"), (2, f"{noise} {cut}"), (3, f"{noise} {less}"), (4, f"x. {short}! y"), (5, None), (6, ""), (4, "x")]
    documents = spark.createDataFrame([(i, t, "extra") for i, t in docs], "doc_id long, text string, item_id string")
    got = contained_items(documents, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): (r.item_shingles, r.shared) for r in got} == {(1, 1): (36, 36), (2, 1): (36, 30), (4, 2): (8, 8)}
    assert contained_items(documents.limit(0), documents.select("item_id", "text").limit(0)).count() == 0


def test_short_items_are_found(spark):
    items = spark.createDataFrame([(1, "Who wrote Hamlet?"), (2, "谁写了哈姆雷特？"), (3, "wrote who"), (4, "?!")], "item_id long, text string")
    docs = [(1, f"{words(*range(50))}. Who wrote Hamlet? {words(*range(50))}"), (2, "who wrote"), (3, "问：谁写了哈姆雷特？答"), (4, "who wrote hamlet")]
    got = contained_items(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.item_id, r.item_shingles, r.shared) for r in got} == {(1, 1, 1, 1), (3, 2, 1, 1), (4, 1, 1, 1)}
