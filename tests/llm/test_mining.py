"""Credentials, hard negatives and phrases against brute-force versions on made-up rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from kvartal.llm.credentials import find_credentials
from kvartal.llm.hard_negatives import mine_hard_negatives
from kvartal.llm.phrases import PhraseIndex, collocations

# every credential below is made up for the test
KEY_ID = "ASIA" + "Q7" * 8
RANDOM = "wJ4lrXUtnFEMI7K7MDENGbPxRfiCYzEXAMPLEKEY"
TEXTS = [
    'Password = "hunter22" and token: short, TOKEN:abc token:token:abcdefgh',
    f"é𝄞 AKIA{'B' * 16} then {'0af1' * 8}x secret='{'0af1' * 7}'",
    f"{KEY_ID} {RANDOM}",
    f"{KEY_ID} {'far ' * 80} {RANDOM}",
    RANDOM,
    "see https://example.com/page for the login: guide",
    "postgres://db.example.com/main user=reader pwd=9s8d7f6g",
    None, "", "AKIA", "abcdef" * 4, "token=123456 " * 3000,
]
BASE = {
    "assign": r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]+",
}


def base_spans(text):
    spans = []
    for order, (kind, pattern) in enumerate(BASE.items()):
        for match in re.finditer(pattern, text or ""):
            size = len(match[2]) if kind == "assign" else len(match[0])
            if size >= {"assign": 6, "access": 20, "hex": 24}[kind]:
                spans.append((match.start(), order, kind, match.end()))
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]


@pytest.fixture(scope="module")
def found(spark):
    rows = [(n, text, "own", 1) for n, text in enumerate(TEXTS)] + [(0, TEXTS[0], None, 2), (None, TEXTS[2], None, None)]
    return find_credentials(spark.createDataFrame(rows, "doc_id long, text string, row string, kind int")).collect()


def test_telling_patterns_are_found_alone(found):
    assert len(found) == len(TEXTS) + 2
    for r in found:
        spans = base_spans(TEXTS[2 if r.doc_id is None else r.doc_id])
        kinds = Counter(span.split(":")[0] for span in spans)
        assert (r.n_assign, r.n_access, r.n_hex) == (kinds["assign"], kinds["access"], kinds["hex"])
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(r.spans.split(",")) | {""}


def test_weak_parts_are_reported_only_together(found):
    weak = {r.doc_id: sorted({x.split(":")[0] for x in r.spans.split(",")} - {"", *BASE}) for r in found}
    assert weak[2] == weak[None] == ["identifier", "secret"]
    assert weak[3] == weak[4] == weak[5] == []
    assert weak[6] == ["endpoint", "identifier", "secret"]


def test_credentials_of_no_documents(spark):
    assert find_credentials(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def negatives_by_force(rows, is_anchor):
    rows = [r for r in rows if r[0] is not None and r[1] is not None and r[2] is not None
            and all(x is not None and np.isfinite(x) for x in r[1])]
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    whole = np.floor(256 * np.array([r[1] for r in rows], float)).astype(int)
    out = []
    for i in np.flatnonzero(is_anchor(ids)):
        scores = whole @ whole[i]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[i] and ids[j] != ids[i]][:5]:
            fits = order[(labels[order] != labels[i]) & (30 * scores[p] <= 100 * scores[order]) & (100 * scores[order] <= 90 * scores[p])]
            out += [(ids[i], ids[p], rank, ids[n], scores[p], scores[n]) for rank, n in enumerate(fits[:10], 1)]
    return sorted(out)


@pytest.mark.parametrize("options", [{}, {"sample_rows": 60, "anchors_per_cluster": 8, "block_rows": 5, "shard_rows": 300}])
def test_hard_negatives_are_exact(spark, options):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 8))
    rows = [(n, (centres[n % 12] + rng.normal(size=8) * 0.4).tolist(), int(n % 5), n) for n in range(900)]
    rows[40] = (40, rows[30][1], 2, 0)  # a tie
    rows += [(1000, None, 1, 0), (1010, [None] * 8, 1, 0), (1020, [float("nan")] * 8, 1, 0), (1030, [0.0] * 8, 1, 0),
             (1040, rows[0][1], None, 0), (None, rows[0][1], 1, 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, shard int").repartition(3)
    got = mine_hard_negatives(table, table["vec_id"] % 10 == 0, **options).collect()
    assert sorted(map(tuple, got)) == negatives_by_force(rows, lambda ids: ids % 10 == 0)


def test_hard_negatives_of_odd_tables(spark):
    shape = "vec_id long, embedding array<float>, label int"
    none = spark.createDataFrame([], shape)
    assert mine_hard_negatives(none, none["vec_id"] == 0).count() == 0
    alone = spark.createDataFrame([(0, [1.0, 2.0], 1), (1, [1.0, 2.0], 2)], shape)
    assert mine_hard_negatives(alone, alone["vec_id"] == 0).count() == 0
    uneven = spark.createDataFrame([(0, [1.0, 2.0], 1), (1, [1.0], 2)], shape)
    with pytest.raises(ValueError, match="between 1 and 2 components"):
        mine_hard_negatives(uneven, uneven["vec_id"] == 0)


def phrases_by_force(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, n in total.items():
        known = {phrase: a for phrase, a in counts[lang].items() if len(phrase) > 1 and a >= least}
        inside = {long[i:j] for long, a in known.items() for i in range(len(long)) for j in range(i + 1, len(long) + 1)
                  if j - i < len(long) and a >= counts[lang][long[i:j]]}
        scored = []
        for phrase, a in known.items():
            if phrase not in inside:
                parts = [(counts[lang][phrase[:k]], counts[lang][phrase[k:]]) for k in range(1, len(phrase))]
                score, k = min((1000 * a * n // (l * r), k) for k, (l, r) in enumerate(parts))
                scored.append((-score, -a, " ".join(phrase).encode(), *parts[k]))
        out += [(lang, rank, phrase.decode(), -a, l, r, n, -score)
                for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def test_collocations_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    names = np.array(["the", "The", "of", "é𝄞", "a.b", "x\ty", "ready,", "go", "\n", "Île", "..", "new york"])
    rows = [(["en", "und", None][n % 3], " ".join(names[(rng.random(200) ** 2 * len(names)).astype(int)]), n) for n in range(40)]
    rows += [("en", None, 0), ("en", "", 0), ("xx", "one two", 0), ("en", " ".join(["again and"] * 3000), 0), rows[0]]
    docs = spark.createDataFrame(rows, "lang string, text string, n int").repartition(3)
    for least, top in [(4, 1000), (20, 15)]:
        got = collocations(docs, least=least, top=top).collect()
        assert sorted(map(tuple, got)) == phrases_by_force([r[:2] for r in rows], least, top)


def test_collocations_of_no_documents(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_index_lists_every_phrase_of_a_shard():
    sequence = np.append(np.random.default_rng(6).integers(0, 4, 500), 0)
    expected = Counter(tuple(sequence[i:i + k]) for k in range(2, 6) for i in range(len(sequence) - k + 1))
    expected = {phrase: n for phrase, n in expected.items() if 0 not in phrase}
    found = {tuple(sequence[at:at + length]): count for length, places, counts in PhraseIndex(sequence).phrases(5)
             for at, count in zip(places, counts)}
    assert found == expected
