"""Each stage of the corpus pipeline on small tables. All texts are made up for the tests."""

import random

import pytest

import corpus_pipeline as pipeline

R = random.Random(11)
WORDS = ["".join(R.choices("abcdefghij", k=R.randint(3, 8))) for _ in range(2_000)]
DOCS = "doc_id long, text string, lang string, source string, n_chars long, n long"


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def table(spark, texts):
    rows = [(i, t, "xx", f"https://site{(i or 0) % 3}.org/a", len(t or ""), 1) for i, t in texts]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Benchmark items and labels: documents 1000 to 1199 are fit, 1200 to 1399 shout in symbols."""
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, prose(1, 40)), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    labels = [(i, int(i < 1200), 0) for i in range(1000, 1400)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def ids(df):
    return sorted((x.doc_id for x in df.select("doc_id").collect()), key=lambda i: (i is None, i))


def test_junk_goes_and_clean_documents_stay(spark, folder):
    texts = [(i, prose(i, 60) if i < 1200 or i == 1500 else "$$$ !!! BUY NOW ### " * 9) for i in (*range(1000, 1400), 1500, 1501)]
    docs = table(spark, texts)
    kept = pipeline.fit_documents(spark, docs, folder)
    assert kept.columns == docs.columns and ids(kept) == [*range(1000, 1200), 1500]


def test_shared_lines_go_from_the_later_document(spark, folder):
    own, shared = prose(2, 30), prose(3, 60)
    docs = table(spark, [(1, shared), (2, f"{own}\n{shared}"), (3, shared), (4, None), (5, ""), (None, shared)])
    kept = {x.doc_id: x.text for x in pipeline.without_shared_lines(spark, docs, folder).collect()}
    assert kept == {1: shared, 2: own, 4: None, 5: "", None: shared}


def test_one_near_duplicate_of_each_group_stays(spark, folder):
    text = prose(4, 200)
    docs = table(spark, [(1, prose(5, 200)), (2, text), (3, text + " more"), (4, text), (5, None), (6, ""), (7, None)])
    kept = pipeline.one_of_each_group(spark, docs, folder)
    assert kept.columns == docs.columns and ids(kept) == [1, 2, 5, 6, 7]


def test_documents_with_a_benchmark_item_go(spark, folder):
    r = random.Random(6)
    reworded = " ".join(w if r.random() > 0.25 else r.choice(WORDS) for w in prose(1, 40).split())
    docs = table(spark, [(1, prose(7, 90) + " " + prose(1, 40)), (2, f"{prose(8, 50)} {reworded} {prose(9, 50)}"), (3, None),
                         *[(i, prose(i, 300)) for i in range(10, 40)]])
    assert ids(pipeline.without_benchmark_items(spark, docs, folder)) == [3, *range(10, 40)]


def test_packed_pieces_fill_sequences_without_gaps(spark, folder):
    docs = table(spark, [(i, prose(i, 40 * i)) for i in range(30)] + [(50, None), (51, "")])
    rows = pipeline.packed(spark, docs, folder).collect()
    assert {x.doc_id for x in rows} == {*range(30), 50, 51}
    ends = {}
    for x in sorted(rows, key=lambda x: (x.sequence_id, x.offset)):
        assert x.offset == ends.get(x.sequence_id, 0)
        ends[x.sequence_id] = x.offset + x.length
    assert max(ends.values()) <= 2048


def test_all_stages_run_on_a_table_without_rows(spark, folder):
    docs = table(spark, [])
    for _, stage in pipeline.STAGES[:-1]:
        found = stage(spark, docs, folder)
        assert found.columns == docs.columns and found.count() == 0
    assert pipeline.packed(spark, docs, folder).count() == 0


@pytest.mark.parametrize("share", [0.15, 0.3])
def test_most_reworded_items_are_found_and_no_others(spark, share):
    from nftlake.llm.decontamination import find_items

    r = random.Random(12)
    often = [w for i, w in enumerate(WORDS) for _ in range(1 + 600 // (i + 1))]
    say = lambda n: r.choices(often, k=n)
    items = [(i, say(r.randint(15, 60))) for i in range(100)] + [(i, say(r.randint(3, 12))) for i in range(100, 120)]
    rows = []
    for i, words in items[:100]:
        changed = [r.choice(often) if r.random() < share else w for w in words]
        rows.append((i, " ".join(say(80) + changed + say(80))))
    rows += [(i, " ".join(say(400))) for i in range(1_000, 1_300)]
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in items], "item_id long, text string")
    found = {(x.doc_id, x.item_id) for x in find_items(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()}
    assert sum((i, i) in found for i in range(100)) >= 90
    text, item = dict(rows), {i: " ".join(w) for i, w in items}
    # Other documents hold an item only where it stands by chance, word for word.
    assert all(f" {item[i]} " in f" {text[d]} " for d, i in found if d != i)
