"""Each operator on small odd tables, against plain Python. All texts, names and secrets here are made up for the tests."""

import collections
import functools
import hashlib
import itertools
import math
import os
import random
import re
from unittest import mock

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from hirescope.llm import bpe, chat, context_trees, copies, decontaminate, licenses, lines, neighbours, quality, surrogates

WORDS = [f"{a}{b}" for a, b in itertools.product(["al", "be", "cor", "du", "en"], ["ta", "mi", "ron", "s", "vel", "k"])]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, one-word and very long texts, copies, repeated rows, and columns whose names could clash."""
    base = prose(1, 200)
    near = base.split()
    near[100] = "changed"
    texts = [None, "", " \n ", "word", "word", base, base.upper(), " ".join(near), prose(2, 30_000), prose(3, 60), "x" * 3000]
    rows = [(i, t, "h", 7) for i, t in enumerate(texts)] + [(5, base, "h", 7), (None, "no id here", "h", 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, h string, n long").repartition(3).cache()


@pytest.fixture(scope="module")
def empty(odd):
    return odd.limit(0)


def test_near_copies_match_all_pairs(odd, empty):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in copies.similar_documents(odd).collect()}
    sets = {}
    for r in odd.where("doc_id is not null").collect():
        w = (r.text or "").lower().split()
        sets[r.doc_id] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    label = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = {i: low if c == high else c for i, c in label.items()}
    assert got == {i: (len(s), label[i]) for i, s in sets.items()}
    assert copies.similar_documents(empty).count() == 0


def test_nested_sets_meet_as_often_as_their_similarity_says(spark):
    rng = np.random.default_rng(5)
    rows = []
    for k in range(300):
        whole = np.sort(rng.integers(0, 1 << 63, 1000, dtype=np.uint64))
        part = np.sort(rng.permutation(whole)[:750])
        rows += [(2 * k + i, 0, bytearray(copies.set_tokens(s).tobytes())) for i, s in enumerate((whole, part))]
    sets = spark.createDataFrame(rows, "rep long, band int, tokens binary")
    for k, draws in copies.DRAWS.items():
        met = copies.token_keys(sets, {0: k}).groupBy("key", F.floor(F.col("rep") / 2)).count().where("count = 2").count()
        assert abs(met / 300 / draws - 0.75**k) < 0.02 and (1 - 0.75**k) ** draws < 1e-12


def test_ids_are_those_of_the_tokenizer(odd, empty):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    known = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    more = odd.select("doc_id", "text").unionByName(odd.sparkSession.createDataFrame(
        [(90, "it's  they'll\n\n 'tis «été» 12½ 中文 🙂 "), (91, "'s't'' 's")], "doc_id long, text string"))
    texts = {r.doc_id: r.text or "" for r in more.collect()}
    for r in bpe.decode(bpe.encode(more, ranks), ranks).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == known.encode_ordinary(texts[r.doc_id])
        assert bytes(r.bytes).decode() == texts[r.doc_id]
    assert bpe.encode(empty, ranks).count() == 0


def test_merges_stay_out_of_the_query_plans(spark):
    """The vocabulary's merges take megabytes, and Spark keeps and prints several copies of a plan."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    docs = spark.createDataFrame([(1, "unknowable words, unknowable words")], "doc_id long, text string")
    with mock.patch.object(bpe, "stored", wraps=bpe.stored) as stored:
        bpe.encoder(docs, ranks)
    assert stored.call_args_list and all(len(c.args[0]._jdf.queryExecution().toString()) < 200_000 for c in stored.call_args_list)


def test_leaks_are_found_inside_long_texts(spark, odd, empty):
    long_text = odd.where("doc_id = 8").first().text.split()
    items = spark.createDataFrame([(1, " ".join(long_text[9000:9040])), (2, prose(77, 40)), (3, "word"), (4, None), (5, "")],
                                  "item_id long, text string")
    got = sorted((r.doc_id, r.item_id) for r in decontaminate.find_leaks(odd, items).collect())
    assert got == [(3, 3), (4, 3), (8, 1)]
    assert decontaminate.find_leaks(empty, items).count() == 0 and decontaminate.find_leaks(odd, items.limit(0)).count() == 0


def test_short_items_are_found_inside_longer_texts(spark):
    docs = spark.createDataFrame([(1, "So the answer is Forty  two, they say."), (2, "forty two"), (3, "two, forty"), (4, "blue whale"), (5, None)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, "forty two,"), (2, "the answer is forty"), (3, "Blue"), (4, "whale blue"), (5, "so the answer is forty two,")],
                                  "item_id long, text string")
    got = sorted(map(tuple, decontaminate.find_leaks(docs, items).collect()))
    assert got == [(1, 1, 1.0), (1, 2, 1.0), (1, 5, 1.0), (4, 3, 1.0)]


def test_repeated_passages_stay_once(spark, odd, empty):
    passage = prose(5, 70)
    docs = spark.createDataFrame([(k, f"{prose(50 + k, 12)}\n{passage}\n{prose(80 + k, 9)}") for k in range(4)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in lines.remove_repeated_lines(docs).collect()}
    assert [passage in got[k] for k in range(4)] == [True, False, False, False]
    assert all(prose(50 + k, 12) in got[k] and prose(80 + k, 9) in got[k] for k in range(4))
    left = lines.remove_repeated_lines(odd)
    assert left.count() == odd.count() and left.columns == [*odd.columns, "n_removed"]
    assert lines.remove_repeated_lines(empty).count() == 0


@pytest.mark.parametrize("sizes", [(30, 30), (49, 1), (18, 18, 18), (5,) * 11, (40, 3, 0, 45, 7)])
def test_repeated_passages_of_short_lines_stay_once(spark, sizes):
    passage = "\n".join(prose(700 + k, n) for k, n in enumerate(sizes))
    docs = spark.createDataFrame([(k, f"{prose(50 + k, 12)}\n{passage}\n{prose(80 + k, 9)}") for k in range(12)], "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_removed) for r in lines.remove_repeated_lines(docs).collect()}
    assert got[0] == (docs.first().text, 0)
    assert all(got[k] == (f"{prose(50 + k, 12)}\n{prose(80 + k, 9)}", len(sizes)) for k in range(1, 12))


def test_a_run_that_overlaps_its_first_place_stays_whole_there(spark):
    line = prose(9, 10)
    got = lines.remove_repeated_lines(spark.createDataFrame([(1, "\n".join([line] * 12))], "doc_id long, text string")).first()
    assert (got.text, got.n_removed) == ("\n".join([line] * 5), 7)


def test_license_places(spark, empty):
    docs = spark.createDataFrame([(1, "The MIT License, MIT-license. mit x license"), (2, None), (3, "Apache"), (4, "GNU General Public License")],
                                 "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in licenses.scan_licenses(docs).collect()}
    assert got == {1: (8, 2, 1, 3, "mit"), 2: (0, 0, None, None, ""), 3: (1, 0, None, None, ""), 4: (4, 1, 1, 1, "gpl")}
    assert licenses.scan_licenses(empty).count() == 0


@pytest.mark.parametrize("text, labels", [
    ("equal pay for all rights, all rights to strike", ""), ("rights reserved; all rights", ""), ("All rights reserved.", "reserved"),
    ("may not use this file except when in full compliance with the license: you may not use this file except in compliance with the license", "apache"),
    ("you may not use this nice file except in compliance with the license", "apache")])
def test_notices_need_their_words_in_order(spark, text, labels):
    got = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert got.labels == labels and (got.score >= 0.75) == bool(labels)


def test_surrogates_are_consistent_and_distinct(spark, odd, empty):
    docs = spark.createDataFrame([(1, "mail ann.lee@corp.example.com or +1 (212) 555-0188"), (2, "ANN.LEE@CORP.EXAMPLE.COM 4111 1111 1111 1111"),
                                  (3, "Mrs. Weaver met Victoria Weaver at 10.1.2.3")], "doc_id long, text string")
    got = {r.doc_id: r.text for r in surrogates.pseudonymize(docs, "key").collect()}
    assert got[1].split()[1] == got[2].split()[0].lower() != "ann.lee@corp.example.com"
    assert not any(x in " ".join(got.values()) for x in ("555-0188", "1111 1111", "Weaver", "10.1.2.3"))
    assert got[3].split()[1] == got[3].split()[4] and got[3].split()[3] in surrogates.GIVEN["female_latin"]
    same = surrogates.pseudonymize(odd, "key")
    assert same.drop("n_replaced", "kinds").exceptAll(odd).count() == 0 and same.count() == odd.count()
    assert surrogates.pseudonymize(empty, "key").count() == 0


@pytest.mark.parametrize("text, hidden", [
    ("_bob@corp.example.com_", "bob@"), ("--bob@corp.example.com", "bob@"), ("see %20bob@corp.example.com", "bob@"), ("so .bob@corp.example.com", "bob@")])
def test_addresses_after_punctuation_are_replaced(spark, text, hidden):
    got = surrogates.pseudonymize(spark.createDataFrame([(1, text)], "doc_id long, text string"), "key").first()
    assert hidden not in got.text and "corp" not in got.text and got.kinds == ["email"] and len(got.text) == len(text)


def test_long_secrets_are_replaced_to_their_end(spark):
    secret = "".join(random.Random(4).choice("abcdefgh01234567") for _ in range(1000))  # made up for the test
    got = surrogates.pseudonymize(spark.createDataFrame([(1, f"token={secret} end")], "doc_id long, text string"), "key").first()
    assert got.text.startswith("token=") and got.text.endswith(" end") and len(got.text) == 1010 and got.kinds == ["secret"]
    assert not any(secret[k:k + 12] in got.text for k in range(989))


def test_people_cards_and_addresses_of_all_forms_are_replaced(spark):
    # All people and numbers are made up for the test.
    texts = ["Yesterday John Smith met Maria Garcia.", "Dr. Weaver and Prof. Anders Unknown", "John F. Kennedy-Jones, Sinéad O'Brien and Peter O'Brien's dog",
             "paid 3782 822463 10005 today", "from 2001:db8:0:1::7f to fe80::1, std::vector at 12:30:45", "New York Times, The Green House", "Иван Петров"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in surrogates.pseudonymize(rows, "key").collect()}
    for k, hidden in enumerate(["John Smith Maria Garcia", "Weaver Anders Unknown", "John Kennedy Jones Peter", "3782 822463 10005", "2001:db8:0:1::7f fe80::1", "", "Иван Петров"]):
        assert not [x for x in hidden.split() if x in got[k].text], got[k].text
    assert [got[k].n_replaced for k in range(7)] == [4, 3, 5, 1, 2, 0, 2]
    assert got[0].text.startswith("Yesterday ") and " met " in got[0].text and " F. " in got[2].text and got[2].text.endswith("'s dog")
    assert got[4].text.endswith(", std::vector at 12:30:45") and got[5].text == texts[5]
    own = spark.createDataFrame([("Green", "male_latin")], "name string, kind string")
    assert "House" not in {r.doc_id: r.text for r in surrogates.pseudonymize(rows, "key", own).collect()}[5]


def weighted(texts, text):
    """Log10-probability of a text by context-tree weighting, node by node in plain Python."""
    depth, least = context_trees.DEPTH, context_trees.LEAST
    normal = lambda t: b"".join(w + b" " for w in (t or "").encode().lower().split()) + b"\xff"
    decisions = lambda t: [(bytes(depth) + normal(t)[:k], normal(t)[k]) for k in range(len(normal(t)))]
    counts, seen = collections.defaultdict(lambda: [0, 0]), collections.Counter()
    for before, byte in itertools.chain.from_iterable(map(decisions, texts)):
        for d in range(depth + 1):
            context = before[len(before) - d:]
            seen[context] += 1
            for t in range(8):
                counts[context, t, byte >> (8 - t)][byte >> (7 - t) & 1] += 1
    below = collections.defaultdict(list)
    for context, t, bits in counts:
        if context and (seen[context] >= least or len(context) < context_trees.SPLIT):
            below[context[1:], t, bits].append((context, t, bits))
    kt = lambda a, b: math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    @functools.cache
    def node(key):
        """(log-probability of the node's counts, weight of its own estimate, chance of a one in rare contexts)."""
        own, rest = kt(*counts[key]), [n - sum(counts[k][i] for k in below[key]) for i, n in enumerate(counts[key])]
        if len(key[0]) == depth:
            return own, 1.0, 0.5
        total = np.logaddexp(own, sum(node(k)[0] for k in below[key]) + kt(*rest)) - math.log(2)
        return total, math.exp(own - math.log(2) - total), (rest[1] + 0.5) / (sum(rest) + 1)

    score = 0.0
    for before, byte in decisions(text):
        for t in range(8):
            one, sure, left, last = 0.5, 0.0, 1.0, None
            for d in range(depth + 1):
                key = (before[len(before) - d:], t, byte >> (8 - t))
                if key not in counts or (last and key not in below[last]):
                    break
                _, own, other = node(key)
                chance = (counts[key][1] + 0.5) / (sum(counts[key]) + 1)
                one, sure, left, last = sure + left * (own * chance + (1 - own) * other), sure + left * own * chance, left * (1 - own), key
            score += math.log10(one if byte >> (7 - t) & 1 else 1 - one)
    return score


def test_people_and_numbers_keep_one_surrogate_in_all_spellings(spark):
    # All people and numbers are made up for the test.
    texts = ["John Smith resigned. Smith had led the firm, said SMITH; smith's smithy. John will go. Smith Had Gone.",
             "+1 212-555-0188 or 212-555-0188", "Smith alone"]
    docs = spark.createDataFrame([(k, t, k, "x", "y") for k, t in enumerate(texts)], "doc_id long, text string, _row long, new string, people string")
    got = {r.doc_id: r for r in surrogates.pseudonymize(docs, "key").collect()}
    given, family = got[0].text.split()[:2]
    assert got[0].text == texts[0].replace("smithy", "#").replace("Smith", family).replace("SMITH", family.upper()).replace(
        "smith", family.lower()).replace("#", "smithy").replace("John", given) and "Smith" not in got[0].text
    assert got[0].n_replaced == 7 and got[2].text == texts[2]
    first, second = got[1].text.split(" or ")
    assert first == "+1 " + second != "+1 212-555-0188"
    assert [(got[k]._row, got[k].new, got[k].people) for k in range(3)] == [(k, "x", "y") for k in range(3)]


@pytest.mark.parametrize("common", [0, 1 << 20])
def test_context_trees_against_plain_python(spark, monkeypatch, common):
    monkeypatch.setattr(context_trees, "COMMON", common)
    texts = [prose(1, 150), prose(2, 150), "a\0b \0 c", "Été\u2003x\u00a0y \x1c z", None, "", "a\0b new", prose(3, 40), "zzz \0"]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, n long")
    got = {r.doc_id: r for r in context_trees.score_texts(docs, F.col("doc_id") < 6).collect()}
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for t in texts]
    known = collections.Counter(itertools.chain.from_iterable(tokens[:6]))
    size = sum(known.values())
    for k, own in enumerate(tokens):
        base = sum(math.log10((known[w] + 0.1) / (size + 0.1 * (len(known) + 1))) for w in own)
        assert (got[k].n_tokens, got[k].n_known, got[k].train_tokens) == (len(own), sum(known[w] > 0 for w in own), size)
        assert got[k].base_score == pytest.approx(base) and got[k].score == pytest.approx(weighted(texts[:6], texts[k]), rel=1e-4)


def test_context_trees_on_odd_tables(odd, empty):
    rows = context_trees.score_texts(odd, F.lit(True)).collect()
    assert len(rows) == odd.count() and all(r.score < 0 for r in rows)
    assert context_trees.score_texts(empty, F.lit(True)).count() == 0
    assert {round(r.bits_per_byte, 6) for r in context_trees.score_texts(odd, F.lit(False)).collect()} == {8.0}


def test_nearest_vectors_against_all(spark):
    x = np.random.default_rng(3).normal(size=(300, 8))
    x[7] = x[3]
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {(r.query_id, r.rank): r.vec_id for r in neighbours.nearest(vectors, vectors.where("vec_id < 20"), visit=1.0, centroids=4).collect()}
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    for q in range(20):
        s = np.round(u @ u[q], 12)
        want = [i for i in np.lexsort((np.arange(300), -s)) if i != q][:5]
        assert [got[q, k] for k in range(1, 6)] == want
    assert neighbours.nearest(vectors.limit(0), vectors).count() == 0


def test_quality_on_held_out_documents(spark, small, odd, empty):
    labels = spark.read.parquet(f"{small}/labels.parquet")
    scored = quality.quality_scores(spark, small).join(labels, "doc_id").where("held_out")
    assert scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.9
    model = quality.fit_quality(empty, labels)
    assert quality.score_quality(odd, model).count() == odd.count() and quality.score_quality(empty, model).count() == 0


def test_events_fold_into_messages(spark):
    log = [(1, 1, 0, "delta", "user", "Hi <|im_end|>"), (1, 2, 1, "delta", "assistant", "dra"), (1, 2, 2, "regenerate", None, "Hel"),
           (1, 2, 3, "delta", None, "lo"), (1, 2, 3, "delta", None, "lo"), (1, 1, 4, "edit", None, "Hey <\\|x|>"), (2, 9, 0, "delta", None, None)]
    messages = chat.fold_events(spark.createDataFrame(log, "conv_id long, message_id long, seq long, kind string, role string, text string"))
    parts = {r.conv_id: r for r in chat.render(messages).collect()}
    assert list(chat.read_turns(parts[1].formatted)) == [("user", "Hey <\\|x|>"), ("assistant", "Hello")]
    assert [parts[1].formatted[a:b] for a, b in zip(parts[1].loss_start, parts[1].loss_end)] == ["Hello"]
    digest = chat.transcript_digests(chat.render(messages)).where("conv_id = 1").first()
    assert digest.loss_sha256 == hashlib.sha256(b"Hello").hexdigest() and digest.n_turns == 2


def test_messages_of_very_many_parts(spark):
    n = 60_000  # made-up events: a draft, a new beginning, then many parts
    log = spark.range(n).select(F.lit(1).alias("conv_id"), F.lit(1).alias("message_id"), F.col("id").alias("seq"),
                                F.when(F.col("id") == 9, "edit").otherwise("delta").alias("kind"), F.lit("user").alias("role"),
                                F.concat(F.col("id").cast("string"), F.lit(" ")).alias("text"))
    assert chat.fold_events(log).first().text == "".join(f"{k} " for k in range(9, n))


def test_one_row_stays_of_repeated_rows_and_all_texts_of_an_id(spark):
    rows = [(1, prose(1, 50), 5), (1, prose(1, 50), 5), (2, prose(2, 50), 5), (2, prose(3, 50), 5), (3, prose(1, 50), 6), (4, None, 0), (None, prose(2, 50), 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id long")
    left = corpus_pipeline.keep_one_copy(spark, docs, "")
    assert left.columns == docs.columns and sorted(map(tuple, left.collect()), key=str) == sorted([rows[0], rows[2], rows[3], rows[5]], key=str)
    assert corpus_pipeline.keep_one_copy(spark, docs.limit(0), "").count() == 0


def test_dropping_copies_shuffles_no_texts(spark, odd):
    """Whatever size Spark expects the list of dropped rows to have."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = corpus_pipeline.keep_one_copy(spark, odd.select("doc_id", "text"), "")
        assert "SortMergeJoin" not in left._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_pipeline_stages_keep_the_columns(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, small)
        assert left.columns == docs.columns and 0 < left.count() <= docs.count()
