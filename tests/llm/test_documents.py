"""The document operators on small tables with odd rows, against plain Python."""

import hashlib
import math
import os
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tierwise.config import Bounds
from tierwise.llm import bpe, dedup, licenses, mixing, quality, secrets, simhash, toxicity
from tierwise.llm.boosting import fit_trees
from tierwise.llm.components import connected_components
from tierwise.operators.ranking import global_rank

# Made-up documents: a null and an empty text, white-space variants, a repeated row,
# a null source, a very long text, and extra columns named like the operators' own.
SCHEMA = "doc_id long, text string, source string, kept boolean, digest string, size int, fp long"
WORDS = [f"w{i}" for i in range(400)]
LONG = " ".join(WORDS[i * i % 400] for i in range(30_000))
TEXTS = [
    (1, "a b  c\td", "x"), (2, "a b c d", "x"), (3, " a b c d", "y"), (4, None, None), (5, "", "y"), (6, "   ", "x"),
    (7, LONG, "x"), (8, LONG + " tail", "y"), (9, "one", None), (9, "one", None), (10, "A b c d e f", "é"), (11, "a B c d e f", "z"),
]


def _norm(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, s, None, "d", 1, 0) for i, t, s in TEXTS], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


@pytest.mark.parametrize("digest", [dedup.text_digest, lambda text: F.length(text).cast("string")], ids=["sha", "weak"])
def test_exact_groups_match_text_equality(docs, none, digest):
    groups = defaultdict(list)
    for i, t, _ in TEXTS:
        groups[_norm(t)].append(i)
    expected = sorted((i, min(g), len(g)) for g in groups.values() for i in g)
    rows = dedup.exact_groups(docs, digest).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in rows) == expected
    assert sorted(r.doc_id for r in rows if r.kept) == sorted(min(g) for g in groups.values())
    assert dedup.exact_groups(none).count() == 0


def test_drop_copies_keeps_columns_and_one_row_each(docs):
    left = dedup.drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted({min(i for i, t, _ in TEXTS if _norm(t) == n) for n in {_norm(t) for _, t, _ in TEXTS}})


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 21)} | {i: 100 for i in range(101, 130)} | {201: 200}


@pytest.mark.parametrize("crowded", [1000, 2])
def test_close_pairs_match_brute_force(spark, crowded):
    rng = np.random.default_rng(1)
    seeds = rng.integers(-(2**63), 2**63 - 1, 12)
    prints = {int(s) for s in seeds}
    for s in seeds:
        for _ in range(15):
            flips = rng.choice(64, rng.integers(1, 5), replace=False)
            prints.add(int((np.array([s]).view(np.uint64) ^ np.bitwise_or.reduce(np.uint64(1) << flips.astype(np.uint64))).view(np.int64)[0]))
    values = np.array(sorted(prints))
    bits = np.bitwise_count(values.view(np.uint64)[:, None] ^ values.view(np.uint64)[None, :])
    expected = {(int(values[i]), int(values[j])) for i, j in zip(*np.nonzero(bits <= 3)) if i < j}
    got = simhash.close_pairs(spark.createDataFrame([(v,) for v in prints], "fp long"), 3, crowded).collect()
    assert {(r.a, r.b) for r in got} == expected


def test_near_duplicates_with_odd_rows(docs, none):
    rows = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    assert rows[4].fp == rows[5].fp == rows[6].fp == 0 and rows[5].component_id == 4
    assert rows[1].component_id == rows[3].component_id == 1
    assert rows[8].component_id == 7 and rows[11].component_id == 10
    assert simhash.near_duplicate_groups(none).count() == 0
    assert sorted(r.doc_id for r in simhash.drop_near_duplicates(docs.dropDuplicates(["doc_id"])).collect()) == [1, 4, 7, 9, 10]


def _highest_quotients(votes, seats):
    won = dict.fromkeys(votes, 0)
    for _ in range(seats):
        won[min(votes, key=lambda k: (-votes[k] / (2 * won[k] + 1), k))] += 1
    return won


def test_apportionment_matches_highest_quotients(spark):
    votes = {"a": 5300.0, "b": 2400.0, "c": 2200.0, "d": 90.0, "e": 10.0, "f": 0.0}
    for seats in (0, 1, 7, 100, 997):
        table = spark.createDataFrame([(k, v, seats) for k, v in votes.items()], "k string, v double, seats long")
        got = {r.k: r.won for r in mixing.apportion(table, [], "k", "v", "seats", "won").collect()}
        assert got == _highest_quotients(votes, seats)


def test_mix_meets_its_targets(spark, docs, none):
    many = [(i, " ".join(["w"] * (1 + i % 40)), "big" if i % 3 else f"s{i % 5}") for i in range(3000)]
    table = spark.createDataFrame(many, "doc_id long, text string, source string")
    rows = mixing.plan_mix(table)[0].toPandas()
    again = mixing.plan_mix(table.repartition(5))[0].toPandas()
    assert rows.sort_values("doc_id").taken.tolist() == again.sort_values("doc_id").taken.tolist()
    by = rows.groupby("source").agg(taken=("taken", "sum"), target=("target", "first"))
    assert (abs(by.taken - by.target) <= 0.02 * by.target + 64).all() and (rows.taken <= 3 * rows["size"]).all()
    assert abs(by.target.sum() - rows["size"].sum()) < 1e-6 * rows["size"].sum()
    odd = {r.doc_id: r for r in mixing.plan_mix(docs)[0].collect()}
    assert odd[4]["size"] == odd[5].taken == 0 and len(odd) == 11
    assert mixing.plan_mix(none)[0].count() == mixing.mix_documents(none).count() == 0
    assert mixing.mix_documents(docs).columns == docs.columns


def test_small_source_of_short_documents_meets_its_target(spark):
    big = spark.range(200).select("id", F.repeat(F.lit("w "), 20_000).alias("text"), F.lit("big").alias("source"))
    small = spark.range(1000, 1100).select("id", F.lit("w").alias("text"), F.lit("small").alias("source"))
    docs = big.union(small).withColumnRenamed("id", "doc_id")
    weights = spark.createDataFrame([("big", 1.0), ("small", 1000.0)], "source string, weight double")
    assert mixing.plan_mix(docs, weights)[0].where("source = 'small'").agg(F.sum("taken")).first()[0] == 300
    assert mixing.mix_documents(docs, weights).where("source = 'small'").count() == 300


def test_many_tiny_sources_get_their_share(spark):
    rows = [(i, "w " * 10, f"s{i // 2:03}") for i in range(400)] + [(i, "w", None) for i in range(400, 403)]
    plan = mixing.plan_mix(spark.createDataFrame(rows, "doc_id long, text string, source string"))[0].toPandas()
    by = plan.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"))
    assert len(by) == 201 and (abs(by.taken - by.target) <= 1).all()
    few = spark.createDataFrame([(1, "a b c d e f g", "x"), (2, "a b c d e", "y")], "doc_id long, text string, source string")
    assert {r.source: r.taken for r in mixing.plan_mix(few)[0].collect()} == {"x": 4, "y": 8}


def test_apportionment_of_many_parties_is_ranked_in_ranges(spark, monkeypatch):
    # Ties at every quotient, and a limit that makes the ranking use several tasks.
    monkeypatch.setattr(mixing, "global_rank", lambda *a: global_rank(*a, method="distributed", bounds=Bounds(rows_per_range=50)))
    votes = {f"p{i:03}": float(1 + i % 3) for i in range(300)}
    table = spark.createDataFrame([(k, v, 500) for k, v in votes.items()], "k string, v double, seats long")
    assert {r.k: r.won for r in mixing.apportion(table, [], "k", "v", "seats", "won").collect()} == _highest_quotients(votes, 500)


def test_text_statistics_by_hand():
    text = "a b c d e\na b c d e\n\n# |"
    assert quality.text_statistics(text)[:5] == (12, 12, 2, 1, 10)
    assert quality.text_statistics(None)[:5] == (0, 0, 0, 0, 0)


def test_counts_and_fingerprints_equal_plain_versions():
    draw = np.random.default_rng(7)
    for size in (0, 1, 2, 3, 5, 6, 40, 300):
        words = [f"W{i}é" for i in draw.integers(0, 12, size)]
        text = "\n".join([" ".join(words), "", "# a", "# a"])
        every = text.split()
        windows = [tuple(every[i : i + 5]) for i in range(len(every) - 4)]
        repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)}
        assert quality.text_statistics(text)[:5] == (len(every), sum(map(len, every)), 2, 1, len(repeated))

        lower = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in every]
        shingles = [" ".join(lower[i : i + 3]) for i in range(len(lower) - 2)] or [" ".join(lower)]
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text, 3) == bits


def test_long_texts_are_counted_like_short_ones(monkeypatch):
    draw = np.random.default_rng(1)
    texts = [" ".join(f"w{i}" for i in draw.integers(0, k, n)) + end for k, n, end in [(3, 90, "\n"), (50, 3000, ""), (5, 4, " "), (9000, 4000, "\n\n#")]]
    texts += ["", " \n", "a", "é " * 40, "x" * 300]
    expected = [quality.text_statistics(t) for t in texts]
    monkeypatch.setattr(quality, "LONG_BYTES", 64)
    assert [quality.text_statistics(t) for t in texts] == expected


def test_trees_keep_their_constraints():
    rng = np.random.default_rng(0)
    x = rng.random((2000, 2))
    y = ((x[:, 0] + 0.3 * np.sin(9 * x[:, 0]) + 0.2 * rng.random(2000)) > 0.6).astype(float)
    model = fit_trees(x, y, [1, 0])
    line = np.column_stack([np.linspace(0, 1, 500), np.full(500, 0.5)])
    assert (np.diff(model.margin(line)) >= -1e-9).all()
    assert ((model.probability(x) > 0.5) == y).mean() > 0.9


def test_quality_without_labels_leaves_the_rules(spark, docs, none):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    kept = {r.doc_id: r.kept for r in quality.judge_quality(docs, model).collect()}
    assert kept[4] is False and len(kept) == 11
    assert quality.keep_good_documents(none, model).columns == docs.columns


def test_toxicity_on_held_out_texts(spark, docs, none):
    # Invented insults built from one stem.
    rows = [(i, f"some plain words {WORDS[i % 90]} here zorb{'abcdefgh'[i % 8]}k and zorb{'hgfedcba'[i % 8]}t" if i % 4 == 0 else f"some plain words {WORDS[i % 90]} here and there") for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(table, labels)
    scored = {r.doc_id: r for r in toxicity.score_toxicity(table, model).collect()}
    assert all(scored[i].predicted == int(i % 4 == 0) for i in range(300, 400))
    odd = toxicity.score_toxicity(docs, model).collect()
    assert len(odd) == len(TEXTS) and all(0 <= r.score <= 1 for r in odd)
    assert toxicity.score_toxicity(none, model).count() == 0


def _plain_gains(counts):
    """Gain of each word from counts of all its beginnings, one at a time."""
    beginnings = defaultdict(lambda: [0, 0, 0])
    after = defaultdict(set)
    steps = {}
    for word, toxic, ordinary in counts:
        ended = word + "\x03"
        sizes = range(min(toxicity.HEAD_LETTERS, len(ended)), len(ended) + 1)
        steps[word] = [("" if n == sizes[0] else ended[: n - 1], ended[:n]) for n in sizes]
        for before, part in steps[word]:
            after[before].add(part)
            for k, n in enumerate((1, toxic, ordinary)):
                beginnings[part][k] += n

    def chance(before, part, k):
        shared = beginnings[part][0] / sum(beginnings[p][0] for p in after[before])
        total = sum(beginnings[p][k] for p in after[before])
        kinds = sum(beginnings[p][k] > 0 for p in after[before])
        return (max(beginnings[part][k] - 0.75, 0) + 0.75 * kinds * shared) / total if total else shared

    return {w: sum(math.log(chance(*s, 1) / chance(*s, 2)) for s in steps[w]) for w in steps}


def test_word_gains_equal_plain_counting(spark):
    rng = np.random.default_rng(3)
    words = sorted({"".join(rng.choice(list("abé"), rng.integers(1, 10))) for _ in range(300)})
    counts = [(w, int(t), int(o)) for w, t, o in zip(words, rng.poisson(0.5, len(words)), rng.poisson(1.0, len(words)))]
    for rows in (counts, [(w, 0, o) for w, _, o in counts]):
        table = spark.createDataFrame([(w, t + o + 1, t, o) for w, t, o in rows], "word string, uses long, toxic long, ordinary long")
        expected = _plain_gains(rows)
        found = {r.word: r.gain for r in toxicity.word_gains(table).collect()}
        assert found.keys() == expected.keys()
        assert all(abs(found[w] - expected[w]) < 1e-5 for w in found)


def test_measures_equal_a_plain_pass_over_the_texts(spark, docs):
    """Common words come by broadcast, rare ones by a join, unknown ones gain nothing."""
    gains = {w: (i % 13) - 6.0 for i, w in enumerate("abcdefgh")}
    words = spark.createDataFrame(list(gains.items()), "word string, gain double")
    model = toxicity.ToxicityModel(words, words.where("word < 'd'"))

    def plain(text):
        own = [gains.get(w, 0.0) for w in {w for w in re.split(r"[^a-zé]+", (text or "").lower()) if w}]
        return (round(sum(own) / len(own), 4), round(math.log(sum(map(math.exp, own)) / len(own)), 4)) if own else (0.0, 0.0)

    # An id whose rows differ in their text, beside one that is repeated whole.
    rows = docs.select("doc_id", "text").union(spark.createDataFrame([(9, "a e zz"), (9, None)], "doc_id long, text string"))
    found = sorted((r.doc_id, round(r["mean"], 4), round(r.ratio, 4)) for r in toxicity.measure_texts(rows, model, "doc_id").collect())
    assert found == sorted((r.doc_id, *plain(r.text)) for r in rows.collect())


def test_tokens_equal_the_library(spark, docs, none):
    from tokenizers import Tokenizer

    vocabulary = bpe.read_vocabulary()
    library = Tokenizer.from_str(vocabulary)
    texts = [t for _, t, _ in TEXTS] + ["ΑΣ ΣΑΣ. aaaaaaa", "it's I'LL <|endoftext|>x", "՘ İ 漢字 ١٢ 👍🏽 é \x85\x1c", "Straße naïve"]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    for r in bpe.token_digests(table, vocabulary).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
    encoded = bpe.encode_documents(table, vocabulary)
    assert all(r.tokens == library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids for r in encoded.collect())
    for r in bpe.decode_documents(encoded, vocabulary).collect():
        assert r.text == library.decode(library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, skip_special_tokens=False)
    assert bpe.encode_documents(none, vocabulary).count() == 0


def test_encoded_documents_carry_the_digest_of_their_decoded_text(spark, docs):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    expected = sorted((r.doc_id, r.n_tokens, r.decoded_sha256) for r in bpe.token_digests(docs, bpe.read_vocabulary()).collect())
    assert sorted((r.doc_id, r.n_tokens, r.decoded_sha256) for r in corpus_pipeline.encode(spark, docs, "").collect()) == expected


def test_pipeline_on_odd_rows_and_on_none(spark, docs, none, workdir):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    words = [" ".join(WORDS[(i * j * j + j) % 400] for j in range(60)) for i in range(1, 60)]
    long = " ".join(f"{w}{i % 7}" for i, w in enumerate(WORDS * 5))
    good = spark.createDataFrame([(100 + i, t, "yxz"[i % 3]) for i, t in enumerate([*words, *words[:9], long, long + " end"])], "doc_id long, text string, source string")
    table = docs.select("doc_id", "text", "source").union(good).withColumn("lang", F.lit(None).cast("string")).withColumn("n_chars", F.length("text"))
    spark.createDataFrame([(i, 1) for i in range(100, 120)], "doc_id long, quality int").write.parquet(f"{workdir}/labels.parquet")
    for name, rows in (("some", table), ("no", table.where("false"))):
        stages = []
        for _, stage in corpus_pipeline.STAGES:
            stage(spark, rows, workdir).write.parquet(f"{workdir}/{name}{len(stages)}")
            rows = spark.read.parquet(f"{workdir}/{name}{len(stages)}")
            stages.append(rows)
        if name == "no":
            assert not any(s.count() for s in stages)
            continue
        assert all(s.columns == table.columns for s in stages[:-1])
        kept = [sorted(r.doc_id for r in s.select("doc_id").collect()) for s in stages]
        assert set(range(100, 159)) <= set(kept[0]) and not {4, 5, 6, 9} & set(kept[0])
        assert [i for i in kept[1] if i >= 100] == [*range(100, 159), 168, 169]
        assert 168 in kept[2] and 169 not in kept[2] and kept[3] == kept[4] and stages[4].where("n_tokens = 0").isEmpty()


def test_licenses_in_other_spellings(spark, none):
    rows = [
        (1, "Copyright (c) 2020 Someone\n\n" + licenses.LICENSE_TEXTS[0][1].upper().replace(",", "")),
        (2, "intro\nreleased under the mit LICENCE\nend"), (3, "released under the MIT license today"), (4, None), (5, ""),
    ]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id, r.line, r.license) for r in licenses.scan_licenses(table, licenses.known_licenses(spark)).collect())
    assert got == [(1, 0, "MIT"), (2, 2, "MIT")]
    assert licenses.scan_licenses(none, licenses.known_licenses(spark)).count() == 0


def test_full_license_texts_in_any_line_width(spark):
    texts = dict(reversed(licenses.LICENSE_TEXTS[:-14]))
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "MIT", "ISC"} <= set(texts)
    mit = texts["MIT"].replace("sublicense", "sublicence")
    # Paragraphs as one line each, but for lines that name a copyright holder.
    wide = {name: re.sub(r"(?<=[a-z,]) *\n *(?=[a-z(])", " ", text) for name, text in texts.items()}
    rows = [(name, "Copyright 2020 Someone\n" + text) for name, text in [*texts.items(), *wide.items()]] + [("MIT", mit)]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id string, text string"), licenses.known_licenses(spark))
    assert sorted((r.doc_id, r.license) for r in found.where("line = 0").collect()) == sorted((name, name) for name, _ in rows)


def test_secrets_are_told_from_addresses(spark, none):
    # Credentials and addresses are made up for this test.
    rows = []
    for i in range(60):
        key = hashlib.sha256(str(i).encode()).hexdigest()
        rows.append((i, f"the login password={key[:18]} works, mail user.{i:02}@mail{i % 9}.example.com or 10.20.{100 + i}.133", "src"))
    rows += [(100, None, None), (101, "", "src")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = secrets.scan_secrets(table).collect()
    assert sorted(r.doc_id for r in found) == list(range(60)) and all("password" in r.before for r in found)
    assert secrets.scan_secrets(none).count() == 0


def test_short_and_digitless_values_of_credentials_are_found(spark):
    # Credentials are made up for this test.
    texts = {
        "password = hunter2": "hunter2", "password: correct-horse-battery": "correct-horse-battery", "the pwd is swordfish": "swordfish",
        '{"api_key":"abc"}': "abc", "DB_PASSWORD=tiger": "tiger", "plain words = nothing": None,
        "postgres://admin:hunter@db.example/x": "hunter", "DB_URL=amqp://me:p%40ss!@mq.example": "p%40ss!", "see http://host.example/a": None,
        "use kJhGfDsAqWeRtYuIoPzXcVbNmLkJhGfDsAqWeRtY here": "kJhGfDsAqWeRtYuIoPzXcVbNmLkJhGfDsAqWeRtY", "Donaudampfschifffahrtsgesellschaft": None,
    }
    table = spark.createDataFrame([(i, t, "src") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    assert {r.doc_id: r.value for r in secrets.find_candidates(table).collect()} == {i: v for i, v in enumerate(texts.values()) if v}
    prose = [(100 + i, f"a secret garden of token words, mail user.{i:02}@mail.example.com", "src") for i in range(40)]
    more = [(200 + i, f"login password = hunter{i} today", "src") for i in range(40)]
    found = secrets.scan_secrets(table.union(spark.createDataFrame(prose + more, table.schema))).collect()
    assert {0, 1, 6, 7, 9, *range(200, 240)} <= {r.doc_id for r in found} and not any(100 <= r.doc_id < 200 for r in found)


def test_vocabulary_folder_is_named_by_the_environment():
    assert os.path.isdir(os.environ["TOKENIZER_DIR"])
