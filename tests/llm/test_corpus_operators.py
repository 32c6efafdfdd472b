"""Corpus operators against brute force, round trips and held-out labels, on rows made up for the tests."""

import gzip
import io
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nftlake.llm import archives, components, decontamination, embeddings, jaccard, language, lines, packing, quality
from nftlake.llm import substrings, token_files
from nftlake.llm.encoding import TextEncoder, default_tokenizer

DOCS = "doc_id long, text string, source string"


def made_up(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefgh", k=r.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    long = made_up(1, 300)
    rows = [(1, long, "a.org"), (2, long, "a.org"), (3, long.replace(" ", "  ", 1), None), (4, None, "b.org/x/y"),
            (5, "", "b.org"), (6, "one two", "b.org"), (6, "one two", "b.org"), (7, made_up(2, 60) + "\n" + long, ""),
            (8, "é" * 150 + "\0" + "é" * 150, "c"), (9, made_up(3, 20_000), "c"), (None, "no id", "c")]
    return spark.createDataFrame(rows, DOCS).withColumn("start", F.lit("clashing name"))


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_encoder_equals_the_tokenizer():
    enc = TextEncoder(default_tokenizer())
    texts = ["", " ", "a  b", "a \n b", "\n\nx", "a\tb c\t", "can't stop", "x\0y", "a\r\nb", "é 漢字 b　 c", made_up(5, 50)]
    texts += [f"before {s} after{s}" for s in enc.special]
    plain = Tokenizer.from_file(default_tokenizer())
    want = [plain.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(x, "<u4").tolist() for x in enc.encode(texts)] == want


def test_words_and_marks_are_encoded_as_the_tokenizer_does():
    enc, r = TextEncoder(default_tokenizer()), random.Random(8)
    parts = ["word", "don", "'t", "'", "’s", ".", ",", "...", "é", "Éa", "ñ", "×", "12", "3", "²", "_", "漢", "\t", " ", "\n", "ß", "ÿ"]
    texts = ["".join(r.choices(parts, k=r.randint(1, 12))) for _ in range(3000)]
    assert enc.encode(texts) == [enc.ids(t) for t in texts]


def test_frequent_words_stay_known(monkeypatch):
    from nftlake.llm import encoding

    monkeypatch.setattr(encoding, "_MEMORY", 50)
    enc, learned = TextEncoder(default_tokenizer()), []
    learn = enc._learn
    monkeypatch.setattr(enc, "_learn", lambda words: (learned.extend(words), learn(words)))
    for i in range(20):
        enc.encode([f"the frequent {made_up(i, 30)}"])
    assert learned.count(" frequent") == 1


def test_token_files_round_trip_and_single_documents(docs, nothing):
    files = token_files.write_token_files(docs, default_tokenizer())
    back = token_files.read_token_files(files).collect()
    enc, place = TextEncoder(default_tokenizer()), 0
    key = lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or "")
    for want, got in zip(sorted(docs.collect(), key=key), sorted(back, key=lambda r: r.start), strict=True):
        ids = np.frombuffer(enc.ids(want.text or ""), "<u4").tolist() + [2]
        assert (got.doc_id, got.start, np.frombuffer(got.ids, "<u4").tolist()) == (want.doc_id, place, ids)
        place += len(ids)
    assert [r.doc_id for r in token_files.read_token_files(files, [9]).collect()] == [9]
    assert token_files.token_file_digest(nothing, default_tokenizer()).count() == 0


def test_a_damaged_frame_is_noticed():
    sink = io.BytesIO()
    writer = token_files.TokenFileWriter(sink, 2)
    writer.add(1, np.arange(500))
    writer.finish()
    raw = bytearray(sink.getvalue())
    assert token_files.TokenFileReader(io.BytesIO(raw), len(raw)).read(0).tolist() == list(range(500))
    raw[200] ^= 1
    with pytest.raises(Exception):
        token_files.TokenFileReader(io.BytesIO(raw), len(raw)).read(0)


@pytest.mark.parametrize("seed", range(20))
def test_plans_place_every_piece_once_without_gaps(seed):
    r = random.Random(seed)
    room = r.choice([7, 64, 2048])
    counts = {r.randint(1, room): r.randint(1, 50) for _ in range(40)}
    used, sequences = dict.fromkeys(counts, 0), {}
    for length, first, count, sequence, offset in packing.plan_sequences(counts, room, groups=8):
        assert first == used[length]
        used[length] += count
        for i in range(count):
            sequences.setdefault(sequence + i, []).append((offset, length))
    assert used == counts
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= room


def test_packed_sequences_hold_all_tokens(docs, nothing):
    enc = TextEncoder(default_tokenizer())
    total = sum(len(enc.ids(r.text or "")) // 4 + 1 for r in docs.collect())
    sizes = [len(r.ids) // 4 for r in packing.packed_sequences(docs, default_tokenizer(), 512).collect()]
    assert sum(sizes) == total and max(sizes) <= 512
    assert packing.pack_documents(nothing, default_tokenizer()).count() == 0


def without_repeats(docs) -> set[tuple[int, bytes, int]]:
    first, want = {}, set()
    for key, text in sorted({(r.doc_id, (r.text or "").encode()) for r in docs.where("doc_id > 0").collect()}):
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 99):
            if first.setdefault(text[i:i + 100], (key, i)) != (key, i):
                gone[i:i + 100] = True
        want.add((key, np.frombuffer(text, "u1")[~gone].tobytes(), int(gone.sum())))
    return want


def test_repeated_strings_equal_brute_force(docs, nothing):
    got = {(r.doc_id, bytes(r.kept), r.n_removed) for r in substrings.remove_repeated_strings(docs).where("doc_id > 0").collect()}
    assert got == without_repeats(docs)
    assert substrings.remove_repeated_strings(nothing).count() == 0


def test_a_phrase_of_many_documents_does_not_fill_one_merge(spark, monkeypatch):
    compare, most = substrings.repeated_windows, 8_000

    def watched(texts, *rest):
        assert sum(map(len, texts)) <= most, "too much text in one merge"
        return compare(texts, *rest)

    monkeypatch.setattr(substrings, "MERGE_BYTES", 2_000)
    monkeypatch.setattr(substrings, "repeated_windows", watched)
    # Phrases of 60 and of 120 bytes in ever new text, and some text around the short one that comes back.
    short, long = made_up(41, 40)[:60], made_up(42, 60)[:120]
    rows = [(i, f"{made_up(100 + i, 30)} {short} {made_up(500 + i % 150, 5)} {made_up(900 + i, 30)} {long} {made_up(1300 + i, 30)}", "s")
            for i in range(1, 201)]
    docs = spark.createDataFrame(rows, DOCS)
    got = {(r.doc_id, bytes(r.kept), r.n_removed) for r in substrings.remove_repeated_strings(docs).collect()}
    assert got == without_repeats(docs)


def test_near_duplicates(docs, nothing):
    got = {r.doc_id: (r.component_id, r.n_shingles) for r in jaccard.near_duplicate_documents(docs).collect()}
    assert [got[k][0] for k in range(1, 10)] == [1, 1, 1, 4, 5, 6, 1, 8, 9]
    assert got[4][1] == got[5][1] == 0 and got[6][1] == 1
    assert jaccard.near_duplicate_documents(nothing).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(7, 7), (100, 99)], "a long, b long")
    got = dict(components.component_ids(links).collect())
    assert got == {**dict.fromkeys(range(41), 0), 99: 99, 100: 99}


def test_shared_lines_go_from_the_later_document(spark, nothing):
    a, b, c = (made_up(k, 8) for k in (11, 12, 13))
    rows = [(1, f"{a}\nhead\n{b}", "s"), (2, f"{c}\n{a}\nhead\n{b}\nhead", "s"), (3, "head", "s"), (4, None, "s")]
    got = {r.doc_id: (r.text, r.n_removed) for r in lines.remove_shared_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {1: (rows[0][1], 0), 2: (f"{c}\nhead", 3), 3: ("head", 0), 4: (None, 0)}
    assert lines.remove_shared_lines(nothing).count() == 0


def test_a_long_shared_text_goes_as_a_whole(spark):
    shared = [made_up(k, 6) for k in range(20_000)]
    rows = [(1, "\n".join(shared), "s"), (2, "\n".join(["own line"] + shared + ["last line"]), "s")]
    got = {r.doc_id: (r.text, r.n_lines, r.n_removed)
           for r in lines.remove_shared_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {1: (rows[0][1], 20_000, 0), 2: ("own line\nlast line", 20_002, 20_000)}


def test_lines_that_stand_twice_in_the_first_document_are_aligned():
    assert lines.common_lines(list("abxab"), list("yabz")) == [1, 2]
    r = random.Random(51)
    for _ in range(200):
        early, late = (r.choices(range(6), k=r.randint(0, 30)) for _ in range(2))
        found = lines.longest_common_lines(early, late)
        rest = iter(early)
        assert all(late[j] in rest for j in found)
        assert len(found) == (decontamination.common_subsequence(early, late) if early else 0)


def test_only_passages_with_enough_words_of_an_item_are_read_in_order(monkeypatch):
    r, read, count = random.Random(6), [], decontamination.common_subsequence
    monkeypatch.setattr(decontamination, "common_subsequence", lambda a, b: read.append(b) or count(a, b))
    for _ in range(300):
        item, span = (r.choices(range(r.choice([8, 40])), k=k) for k in (10, 70))
        want = max(((count(item, p), p) for p in decontamination._passages(span, 10)), key=lambda x: x[0])
        assert decontamination._closest(item, span, 0.5) == want if want[0] >= 5 else True
    read.clear()
    assert decontamination._closest(list(range(10)), list(range(6, 80)), 0.5) == (0, []) and not read


def test_benchmark_items_are_found_copied_and_reworded(spark, nothing):
    item = made_up(21, 40)
    changed = " ".join(w if i % 5 else "other" for i, w in enumerate(item.split()))
    rows = [(1, made_up(22, 200) + " " + item, "s"), (2, changed + " " + made_up(23, 90), "s"), (3, made_up(24, 300), "s"),
            (4, None, "s")]
    items = spark.createDataFrame([(7, item), (8, None), (9, " ")], "item_id long, text string")
    found = decontamination.find_items(spark.createDataFrame(rows, DOCS), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 7), (2, 7)}
    assert decontamination.find_items(nothing, items).count() == 0


def test_words_of_an_item_all_over_a_long_document_are_no_match(spark):
    words = made_up(21, 40).split()
    parts = [" ".join(words[k:k + 10]) for k in range(0, 40, 10)]
    apart = " ".join(f"{part} {made_up(30 + k, 3_000)}" for k, part in enumerate(parts))
    on_and_on = " ".join(" ".join([part] * 15) for part in parts[:3])
    rows = [(1, apart, "s"), (2, on_and_on, "s"), (3, f"{apart} {' '.join(words)} {apart}", "s")]
    items = spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")
    found = decontamination.find_items(spark.createDataFrame(rows, DOCS), items).collect()
    assert [(r.doc_id, r.item_id, r.common) for r in found] == [(3, 7, 1.0)]


def test_languages_and_mixtures(spark):
    r = random.Random(3)
    say = lambda letters, n: " ".join("".join(r.choices(letters, k=5)) for _ in range(n))
    rows = [(i, say("abcde", 40), "x") if i % 2 else (i, say("vwxyz", 40), "y") for i in range(40)]
    learn = spark.createDataFrame([*rows, (50, None, "x"), (51, "abc", None)], "doc_id long, text string, lang string")
    new = spark.createDataFrame([(1, say("abcde", 30)), (2, say("abcde", 30) + " " + say("vwxyz", 60)), (3, None), (4, "12 — 3")],
                                "doc_id long, text string")
    got = {x.doc_id: x for x in language.predict_language(new, learn).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 4)] == ["x", "y", "und", "und"]
    assert set(got[1].languages) == {"x"} and abs(got[2].languages["y"] - 2 / 3) < 0.05


def test_vectors_equal_brute_force(spark):
    r = np.random.default_rng(4)
    v = r.normal(size=(60, 8))
    v[30:] = v[:30] + r.normal(size=(30, 8)) * 0.35
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(60, None), (61, [0.0] * 8), (62, [float("nan")] * 8), (63, [1.0, None]),
                                                         (64, v[0].tolist()), (65, [])]
    unit = np.vstack([v, v[:1]]) / np.linalg.norm(np.vstack([v, v[:1]]), axis=1)[:, None]
    ids, near = [*range(60), 64], unit @ unit.T >= 0.9
    want = {**dict.fromkeys(range(60, 66), 0), **{k: int(n) - 1 for k, n in zip(ids, near.sum(1), strict=True)}}
    got = embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {x.vec_id: x.n_links for x in got} == want
    assert all(x.kept == (x.vec_id == x.component_id) for x in got)


def test_vectors_that_share_an_id_have_links_of_their_own(spark):
    rows = [(1, [1.0, 0.0]), (5, [1.0, 0.1]), (5, [0.0, 1.0]), (6, [0.1, 1.0]), (7, [0.1, 1.1]), (8, [-1.0, 0.0])]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("key0", F.lit("clashing name"))
    got = sorted((r.vec_id, r.n_links, r.component_id) for r in embeddings.near_duplicate_vectors(docs).collect())
    assert got == [(1, 1, 1), (5, 1, 1), (5, 2, 1), (6, 2, 1), (7, 2, 1), (8, 0, 8)]
    assert embeddings.near_duplicate_vectors(docs.limit(0)).count() == 0


def test_archives_of_both_versions_become_warc(spark):
    page = b"<p>" + b"x" * 200

    def arc(version: int, captures: list[tuple[str, str, bytes]]) -> bytes:
        more, about = ("200 - - 0 f.arc " if version == 2 else ""), f"{version} 0 made\n".encode()
        out = f"filedesc://f.arc 0.0.0.0 20000101000000 text/plain {more}{len(about)}\n".encode() + about
        for url, date, body in captures:
            out += f"\n{url} 1.2.3.4 {date} text/html {more}{len(body)}\n".encode() + body
        return out

    http = b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n"
    rows = [("one", bytearray(arc(1, [("http://a/b c", "20010203040506", http + page), ("http://s", "2001", b"")]))),
            ("two", bytearray(gzip.compress(arc(2, [("http://d", "20020203040506", http + page)])))), ("none", None)]
    files = archives.convert_arc_files(spark.createDataFrame(rows, "path string, content binary"))
    got = {x.url: x for x in archives.read_warc_files(files, payloads=True).collect()}
    assert {u: x.record_type for u, x in got.items()} == {"http://a/b c": "response", "http://s": "resource", "http://d": "revisit"}
    assert bytes(got["http://a/b c"].payload) == page and got["http://d"].refers_to == got["http://a/b c"].record_id
    assert got["http://d"].payload_bytes == len(page)
    captures = archives.read_arc_files(spark.createDataFrame(rows, "path string, content binary"))
    assert {x.url: x.date for x in captures.collect()}["http://s"] == "2001-01-01T00:00:00Z"
    none = archives.convert_arc_files(spark.createDataFrame([], "path string, content binary"))
    assert archives.read_warc_files(none).count() == 0


def test_quality_learns_unfit_words_and_keeps_all_columns(spark):
    rows = [(i, made_up(i, 30) + (" vilewordx" if i % 3 == 0 else " !!! ###" * 20 if i % 3 == 1 else ""), f"site{i % 4}.org/p{i % 2}")
            for i in range(300)]
    docs = spark.createDataFrame([*rows, (999, None, None)], DOCS)
    for name in ("n", "toxic", "low_quality", "n_host", "toxic_host"):
        docs = docs.withColumn(name, F.lit("clashing name"))
    labels = spark.createDataFrame([(i, int(i % 3 != 1), int(i % 3 == 0)) for i in range(200)], "doc_id long, quality int, toxic int")
    got = quality.judge_documents(docs.withColumn("rejected", F.lit(None)).withColumn("p_toxic", F.lit(2)), labels)
    assert got.columns == [*docs.columns, "p_low_quality", "p_toxic", "rejected"]
    new = [r for r in got.collect() if 200 <= r.doc_id < 300]
    assert np.mean([r.rejected == (r.doc_id % 3 < 2) for r in new]) > 0.95
    assert quality.judge_documents(docs, labels.limit(0)).where("rejected").count() == 0
