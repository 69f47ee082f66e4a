"""Corpus operators on small tables with odd rows, against brute-force versions."""

from __future__ import annotations

import gzip
import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kvartal.llm.exact_dedup import exact_duplicates
from kvartal.llm.language_model import GatedNetwork, language_scores
from kvartal.llm.line_dedup import dedup_lines
from kvartal.llm.mixing import mix_sources
from kvartal.llm.near_dedup import near_duplicates
from kvartal.llm.nearest import nearest_neighbours
from kvartal.llm.packing import pack_documents, plan_block
from kvartal.llm.substring_dedup import COVER, PERIOD, remove_repeats
from kvartal.llm.toxicity import chain_messages, tag_toxicity, train_toxicity
from kvartal.llm.warc import read_warc, record_bytes, salvage, write_warc
from kvartal.llm.words import find_words

SCHEMA = "doc_id long, text string, source string, size long, row string, hash int"


def words(n: int, seed: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(f"w{x}" for x in rng.integers(0, 5000, n))


# made-up texts: copies, near copies, shared passages, blank and missing ones
LONG = words(120, 1)
NEAR = LONG.replace(LONG.split()[60], "other", 1)
TEXTS = [
    (1, LONG), (2, LONG.replace(" ", "\n\t", 3)), (3, NEAR), (4, words(80, 2)), (5, None), (6, ""), (7, " \n "),
    (8, words(30, 3) + " " + " ".join(LONG.split()[10:60])), (9, "Ärger two"), (10, "ärger two"), (11, "Two words"),
    (12, "two Words"), (4, words(80, 2)), (None, words(50, 4)), (None, None), (13, words(20_000, 5)),
]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    rows = [(i, text, None if n % 5 == 0 else f"s{n % 3}", 1, "x", 2) for n, (i, text) in enumerate(TEXTS)]
    path = str(tmp_path_factory.mktemp("docs") / "docs")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_exact_duplicates(docs, no_docs):
    found = exact_duplicates(docs).collect()
    groups = defaultdict(list)
    for i, text in TEXTS:
        groups[hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest()].append(i)
    assert len(found) == len(TEXTS) and sum(r.kept for r in found) == len(groups)
    for r in found:
        ids = groups[r.text_sha256]
        assert r.group_size == len(ids)
        assert r.keep_id == min((i for i in ids if i is not None), default=None)
    assert exact_duplicates(no_docs).count() == 0


def test_mixture_meets_targets_and_repeats_itself(docs, no_docs):
    first, again = (mix_sources(docs).drop("row").collect() for _ in range(2))
    assert first == again and len(first) == len(TEXTS)
    taken, targets = Counter(), {}
    for r in first:
        taken[r.source] += r.taken
        targets[r.source] = r.target
        assert r.taken <= 2 * r.size and (r.taken > 0) == (len(r.positions) > 0)
        assert all(0 <= p <= 1 for p in r.positions)
    assert all(abs(taken[s] - t) <= 1 for s, t in targets.items())
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r.size for r in first))
    assert mix_sources(no_docs).count() == 0


def test_packing_is_a_round_trip(docs, no_docs):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = Counter((i, tuple(reference.encode(t or "", add_special_tokens=False).ids) + (0,)) for i, t in TEXTS)
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for r in pack_documents(docs).collect():
        assert zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 and len(r.ids) == r.length
        pieces[r.doc_id, r.doc_tokens].setdefault(r.start, []).append(r.ids)
        sequences[r.sequence_id].append((r.offset, r.length))
    for (i, ids), times in expected.items():
        if times == 1 and i is not None:
            assert tuple(x for _, parts in sorted(pieces[i, len(ids)].items()) for x in parts[0]) == ids
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024 and (end & (end - 1)) == 0
    assert pack_documents(no_docs).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_plan_places_every_token_once(seed):
    sizes = np.random.default_rng(seed).integers(1, 3000, 400 * seed + 1)
    plan = plan_block(sizes, 1024)
    seen = [np.zeros(n, int) for n in sizes]
    for doc, start, length, _, _ in plan:
        seen[doc][start:start + length] += 1
    assert all((x == 1).all() for x in seen)


def test_cover_has_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_repeated_passages(docs, no_docs):
    texts = [(i, split(t)) for i, t in TEXTS]
    starts = Counter(tuple(w[k:k + 35]) for _, w in texts for k in range(len(w) - 34))
    expected = Counter()
    for i, w in texts:
        keep = np.ones(len(w), bool)
        for k in range(len(w) - 34):
            if starts[tuple(w[k:k + 35])] > 1:
                keep[k:k + 35] = False
        expected[i, len(w), int((~keep).sum()), " ".join(x for x, good in zip(w, keep) if good)] += 1
    assert Counter(map(tuple, remove_repeats(docs).collect())) == expected
    assert remove_repeats(no_docs).count() == 0


def test_repeated_lines(spark, no_docs, tmp_path):
    texts = [(2, "a\nb\nc\nown"), (1, "x\na\nb\nc\ny"), (3, "a\n\nb\nz"), (4, "a\nz"), (5, None), (6, ""), (None, "y\nq\nz")]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(str(tmp_path / "lines"))
    found = {r.doc_id: (r.text, r.n_removed) for r in dedup_lines(spark.read.parquet(str(tmp_path / "lines"))).collect()}
    assert found == {1: ("x\na\nb\nc\ny", 0), 2: ("own", 3), 3: ("\nz", 2), 4: ("a\nz", 0), 5: (None, 0), 6: ("", 0),
                     None: ("y\nq\nz", 0)}
    assert dedup_lines(no_docs).count() == 0


def test_a_long_line_repeats_by_itself(spark, tmp_path):
    long, short = words(50, 6), words(49, 7)
    texts = [(1, f"own\n{long}\n{short}"), (2, long), (3, f"a\n {long}\nb\n{long}"), (4, f"{short}\nc"), (5, short)]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(str(tmp_path / "lines"))
    found = {r.doc_id: (r.text, r.n_removed) for r in dedup_lines(spark.read.parquet(str(tmp_path / "lines"))).collect()}
    assert found == {1: (texts[0][1], 0), 2: ("", 1), 3: ("a\nb", 2), 4: (texts[3][1], 0), 5: (short, 0)}


def test_near_duplicates(docs, no_docs):
    found = near_duplicates(docs).collect()
    by_id = {r.doc_id: r for r in found if r.doc_id is not None}
    assert len(found) == len(TEXTS)
    assert {i for i, r in by_id.items() if r.component_id == 1} == {1, 2, 3}
    assert by_id[12].component_id == 11 and by_id[10].component_id == 9 + 1
    assert [by_id[i].n_shingles for i in (5, 6, 7, 9, 4)] == [0, 0, 0, 1, 76]
    assert sum(r.kept for r in found if r.doc_id == 4) == 1
    assert near_duplicates(no_docs).count() == 0


def test_every_near_copy_joins_its_group(spark, tmp_path):
    # many copies of one text, each with another word changed, and unrelated texts
    base = words(60, 9).split()
    rows = [(i, " ".join([*base[:i % 60], f"new{i}", *base[i % 60 + 1:]])) for i in range(300)]
    rows += [(i, words(60, i)) for i in range(1000, 1050)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "copies"))
    found = near_duplicates(spark.read.parquet(str(tmp_path / "copies"))).collect()
    shingles = {i: {tuple(t.split()[k:k + 5]) for k in range(56)} for i, t in rows}
    group = {i: i for i in shingles}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in shingles:
        for b in shingles:
            common = len(shingles[a] & shingles[b]) if a < b else 0
            if 100 * common >= 75 * (len(shingles[a]) + len(shingles[b]) - common):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    assert {r.doc_id: r.component_id for r in found} == {i: root(i) for i in shingles}


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(600, 8)).astype(np.float32)
    points[100:200] = points[100]  # ties
    odd = [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (None, [1.0] * 8), (1003, [None] + [1.0] * 7)]
    rows = [(i, x.tolist()) for i, x in enumerate(points)] + odd
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for r in nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=10, leaf_points=20).collect():
        found[r.query_id].append((r.rank, r.vec_id, r.score))
    exact, hits = points.astype(float), 0
    for q in range(0, 600, 20):
        scores = (exact * exact[q]).sum(1)
        scores[q] = -np.inf
        best = np.lexsort((np.arange(600), -scores))[:10]
        mine = sorted(found[q])
        assert [r for r, _, _ in mine] == list(range(1, 11))
        assert all(s == pytest.approx(scores[v], abs=1e-9) for _, v, s in mine)
        hits += len({v for _, v, _ in mine} & set(best.tolist()))
    assert hits >= 0.9 * 300
    assert nearest_neighbours(vectors.limit(0), vectors).count() == 0


def test_chain_messages_equal_enumeration():
    rng = np.random.default_rng(2)
    lift, moves = rng.uniform(0.1, 3, 4), rng.uniform(0.2, 2, (2, 2))
    weight = np.zeros((4, 2))
    for path in np.ndindex(2, 2, 2, 2):
        p = np.prod([lift[t] for t in range(4) if path[t]]) * moves[0, path[0]]
        p *= np.prod([moves[a, b] for a, b in zip(path, path[1:])])
        weight[np.arange(4), path] += p
    forward, backward = chain_messages(lift, np.array([0, 4]), moves)
    both = forward * backward
    assert both / (both + (1 - forward) * (1 - backward)) == pytest.approx(weight[:, 1] / weight.sum(1))


def test_toxic_documents_and_places(spark, docs):
    # invented stand-ins for offensive words
    rows = [(i, words(40, i) + (" zork blarg " + words(5, i) if i % 4 == 0 else "")) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    model = train_toxicity(table, table.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")))
    scored = tag_toxicity(table, model).collect()
    assert np.mean([(r.toxicity >= 0.5) == (r.doc_id % 4 == 0) for r in scored]) > 0.98
    hit = next(r for r in scored if r.doc_id == 4)
    assert hit.text.encode()[hit.toxic_spans[0].start:hit.toxic_spans[0].end] == b"zork blarg"
    odd = tag_toxicity(docs, model)
    assert odd.columns == [*docs.columns, "toxicity", "toxic_spans"]
    assert odd.where("toxicity between 0 and 1").count() == len(TEXTS)


def test_language_scores(spark, docs, no_docs):
    found = language_scores(docs, F.col("doc_id") % 3 != 0).collect()
    training = [[w.lower() if w.isascii() else w for w in split(t)] for i, t in TEXTS if i is not None and i % 3]
    counts = Counter(w for text in training for w in text)
    tokens = sum(counts.values()) + len(training)
    assert len(found) == len(TEXTS) and all(r.train_tokens == tokens for r in found)
    text = {i: t for i, t in TEXTS}
    for r in found:
        if r.doc_id in (1, 4, 6, 8):
            own = [w.lower() for w in split(text[r.doc_id])]
            base = sum(np.log10(counts[w] + 0.5) for w in own) + np.log10(len(training) + 0.5)
            base -= (len(own) + 1) * np.log10(tokens + 0.5 * (len(counts) + 2))
            assert r.base_score == pytest.approx(base) and r.n_tokens == len(own) + 1
            assert r.n_known == sum(w in counts for w in own) + 1
        assert r.score < 0
    assert language_scores(no_docs, F.lit(True)).count() == 0


def test_network_gradient():
    network = GatedNetwork(4, 3)
    network.p = {k: v.astype(float) for k, v in network.p.items()}
    rng = np.random.default_rng(0)
    now, following, state = rng.integers(0, 4, (5, 2)), rng.integers(0, 4, (5, 2)), rng.normal(size=(2, 3))
    loss, gradient, _ = network.gradient(now, following, state)
    for name, weights in network.p.items():
        at = np.unravel_index(np.abs(gradient[name]).argmax(), weights.shape)
        weights[at] += 1e-6
        assert (network.gradient(now, following, state)[0] - loss) / 1e-6 == pytest.approx(gradient[name][at], rel=1e-3)
        weights[at] -= 1e-6


def test_network_learns_from_all_of_a_long_stream():
    # the second pattern only comes late in every part of the stream
    stream = np.tile(np.repeat([[0, 1], [2, 3]], 6000, axis=0).ravel(), 64)
    network = GatedNetwork(5, 8)
    network.train(stream)
    early, late = network.score(np.array([0, 1] * 20 + [2, 3] * 20), np.array([0, 40, 80]), 4)
    assert late > early - 3


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a/ b", "<p>same</p>"), (2, None, "<p>same</p>"), (3, "u", None), (4, "u", "é" * 50_000), (None, "u", "x")]
    write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w"))
    rows = {r.record_id: r for r in read_warc(spark, str(tmp_path / "w")).collect()}
    assert all(r.problem is None for r in rows.values()) and len(rows) == 5
    assert rows["urn:page:1"].refers_to == "urn:page:2" and rows["urn:page:1"].payload_bytes == 11
    assert rows["urn:page:4"].payload.decode() == "é" * 50_000 and rows["urn:page:3"].payload == b""


def test_salvage_skips_damage():
    # deliberately corrupted archive
    parts = [gzip.compress(record_bytes(f"urn:page:{i}", words(50, i).encode())) for i in range(4)]
    broken = parts[1][:40] + b"\0\0\0\0" + parts[1][44:]
    plain = record_bytes("urn:page:9", b"plain")
    rows = list(salvage(parts[0] + broken + parts[2] + b"junk" + plain + parts[3][:-20]))
    assert [r.get("record_id") for r in rows] == ["urn:page:0", None, "urn:page:2", None, "urn:page:9", None]
    gap = rows[1]
    assert (gap["start"], gap["length"]) == (len(parts[0]), len(broken)) and gap["problem"]
    assert rows[-1]["length"] == len(parts[3]) - 20


def test_salvage_inside_a_member():
    # deliberately corrupted archives, each with all records in one gzip member
    parts = [record_bytes(f"urn:page:{i}", words(3000, i).encode()) for i in range(4)]
    bad = parts[1].replace(b" w", b" v", 1)
    alone = gzip.compress(record_bytes("urn:page:9", b"last"))
    ids = lambda data: [r.get("record_id") for r in salvage(data)]
    assert ids(gzip.compress(parts[0] + bad + parts[2]) + alone) == ["urn:page:0", None, "urn:page:2", "urn:page:9"]
    for level in (0, 6):
        member = gzip.compress(b"".join(parts), level)
        assert ids(member[:len(member) * 5 // 8]) == ["urn:page:0", "urn:page:1", None]
        assert ids(member[:len(member) * 5 // 8] + alone) == ["urn:page:0", "urn:page:1", None, "urn:page:9"]
        assert ids(member[:-8] + b"\0" * 8 + alone) == [*(f"urn:page:{i}" for i in range(4)), None, "urn:page:9"]


def test_words_are_those_of_bytes_split():
    texts = ["a  bc\x0bÄé", "", None, " x", "y z\x1cq"]
    found = find_words(pa.array(texts))
    assert found.counts.tolist() == [len((t or "").encode().split()) for t in texts]
    assert find_words(pa.array(["AbÄ"])).hashes(True)[0] == find_words(pa.array(["aBÄ"])).hashes(True)[0]


def test_very_long_white_space_is_packed(spark):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    text = "one" + " " * 2_000_000 + "two"
    pieces = pack_documents(spark.createDataFrame([(1, text)], "doc_id long, text string")).orderBy("start").collect()
    assert [i for piece in pieces for i in piece.ids] == [*reference.encode(text, add_special_tokens=False).ids, 0]


def test_line_dedup_keeps_columns_of_any_name(spark, tmp_path):
    rows = [(1, "one\ntwo\nthree", 7, 8), (2, "two\none\ntwo\nfour", 7, 8)]
    spark.createDataFrame(rows, "doc_id long, text string, _row int, removed int").write.parquet(f"{tmp_path}/lines")
    found = dedup_lines(spark.read.parquet(f"{tmp_path}/lines")).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == [(1, "one\ntwo\nthree", 7, 8, 3, 0), (2, "two\nfour", 7, 8, 4, 2)]


def test_neighbour_search_refuses_uneven_vectors(spark):
    uneven = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0])], "vec_id long, embedding array<float>")
    with pytest.raises(ValueError, match="between 1 and 2 components"):
        nearest_neighbours(uneven, uneven)
