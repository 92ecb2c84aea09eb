"""Each corpus operator against a brute-force version or an exact round trip, on small made-up rows."""

import hashlib
import json
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wxgrid.llm import chat, jobs, mixing, near_duplicates, nearest, passages, pieces, suffix_tree, token_files, top_products, toxicity

DOCS = "doc_id long, text string, source string, ids string, score string"


def made_up(n, seed=1):
    """``n`` made-up words."""
    choose = random.Random(seed)
    return ["".join(choose.choices(["ta", "ro", "mi", "Ke", "lu", "sen", "é"], k=3)) for _ in range(n)]


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: long ones, copies, near copies, shared passages, nulls, empty and repeated rows, and
    columns whose names operators use themselves."""
    base, passage, rows = made_up(300), made_up(70, 2), []
    for k in range(12):
        words = list(base)
        words[20 * k] = f"changed{k}"
        rows.append((k, " ".join(words), "a"))
    rows += [(20, " ".join(made_up(40, 3) + passage + made_up(40, 4)), "b"), (21, " ".join(made_up(60, 5) + passage), None)]
    rows += [(30, None, "a"), (31, "", "b"), (32, " \n\t", None), (33, "one", "c"), (33, "one", "c"), (34, "é 漢 \U0001f600  two\n", "c"), (None, "no id", "c"), (35, " ".join(made_up(20_000, 6)), "d")]
    return spark.createDataFrame([(*row, "clash", "clash") for row in rows], DOCS)


def test_near_duplicates_equal_all_pairs(docs):
    rows = docs.collect()
    sets = [{tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if (w := split(row.text)) else set() for row in rows]
    root = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    least = defaultdict(list)
    for row, own in zip(rows, root, strict=True):
        least[own].append(row.doc_id)
    smallest = {own: min((i for i in ids if i is not None), default=None) for own, ids in least.items()}
    want = Counter((row.doc_id, len(s), smallest[own], row.doc_id == smallest[own]) for row, s, own in zip(rows, sets, root, strict=True))
    assert Counter(map(tuple, near_duplicates.near_duplicates(docs, 3, 85).collect())) == want
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_near_copies_of_a_missing_original_stay_together(spark):
    """The copies are made up: each has four other words, so most pairs aren't linked but by way of others."""
    base, choose, rows = made_up(300), random.Random(8), []
    for k in range(300):
        words = list(base)
        for at in choose.sample(range(300), 4):
            words[at] = f"changed{k}x{at}"
        rows.append((k, " ".join(words)))
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (split(text) for _, text in rows)]
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if root[i] != root[j] and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    assert set(root) == {0}
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {row.doc_id: row.component_id for row in found.collect()} == dict(enumerate(root))


def test_near_copies_below_the_threshold_hardly_meet(spark):
    """Copies of a made-up text with 4 to 20 changed words: all links that the leader has no part in are found."""
    choose, base = random.Random(3), made_up(150, 8)
    texts = [list(base) for _ in range(300)]
    for words in texts[1:]:
        for at in choose.sample(range(150), choose.randint(4, 20)):
            words[at] = choose.choice(base)
    for k in range(1, 60, 3):
        texts[k + 1] = list(texts[k])
        texts[k + 1][choose.randrange(150)] = "changed"
    sets = [{tuple(w[i : i + 3]) for i in range(148)} for w in (split(" ".join(words)) for words in texts)]
    linked = lambda a, b: 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    far = {k for k in range(300) if not linked(0, k)}
    want = {(a, b) for b in range(1, 300) for a in range(1, b) if (a in far or b in far) and linked(a, b)}
    rows = [(0, k, k, " ".join(words), " ".join(base)) for k, words in enumerate(texts) if k]
    groups = spark.createDataFrame(rows, "a long, node long, root long, text string, text_a string")
    pairs = [(min(row), max(row)) for row in near_duplicates.close_pairs(groups, 3, 85).collect()]
    assert len(far) > 100 and len(want) > 10
    assert want <= set(pairs)
    assert len(pairs) < len(want) + 300


def test_repeated_passages_are_found_and_taken_out(docs):
    found = passages.repeated_passages(docs).where("doc_id >= 20").collect()
    assert [(row.doc_id, row.first_word, row.n_words, row.source_id) for row in found] == [(21, 60, 70, 20)]
    left = passages.without_passages(docs, passages.repeated_passages(docs))
    assert left.columns == docs.columns
    assert split(left.where("doc_id = 21").first().text) == split(" ".join(made_up(60, 5)))
    assert passages.repeated_passages(left).count() == 0
    assert passages.repeated_passages(docs.limit(0)).count() == 0


@pytest.mark.parametrize("length", [50, 55, 60])
def test_short_passages_with_a_changed_word_are_found(spark, length):
    """The words are made up, 400 passages that stand in two documents each."""
    choose, rows = random.Random(length), []
    word = lambda: f"w{choose.randrange(10**6)}"
    for k in range(400):
        passage = [word() for _ in range(length)]
        for doc_id in (k, 1000 + k):
            rows.append((doc_id, " ".join([word() for _ in range(30)] + passage + [word() for _ in range(30)])))
            passage[length // 2] = "changed"
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(row.doc_id, row.source_id) for row in found} <= {(1000 + k, k) for k in range(400)}
    assert len({row.doc_id for row in found}) >= 0.95 * 400


def test_passages_around_a_common_line_are_found(spark):
    """The words are made up: 300 passages that stand in two documents each, all around a line that document 0 has too."""
    choose = random.Random(40)
    several = lambda n: [f"w{choose.randrange(10**6)}" for _ in range(n)]
    line = several(40)
    rows = [(0, " ".join(several(60) + line + several(60)))]
    for k in range(1, 301):
        passage = several(5) + line + several(5)
        rows += [(doc_id, " ".join(several(30) + passage + several(30))) for doc_id in (k, 1000 + k)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((row.doc_id, row.source_id, row.first_word, row.n_words) for row in found) == [(1000 + k, k, 30, 50) for k in range(1, 301)]


def test_pieces_equal_the_library_and_decode(docs):
    model = jobs.tokenizer_file("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_proto=model)
    for row in pieces.decode_pieces(pieces.encode_pieces(docs, model), model).collect():
        assert row.ids == library.encode(row.text or "")
        assert row.decoded == (row.text or "")
    choose = random.Random(7)
    for _ in range(500):
        text = "".join(choose.choices([" the", "ing", " ", "  ", "er", "==", "1", "\n", "é", "漢", "\U0001f600", ").", "²"], k=choose.randint(1, 30)))
        assert np.frombuffer(pieces.compiled(model).encode(text), "<i4").tolist() == library.encode(text)


@pytest.mark.parametrize("bits", [False, True])
def test_token_files_read_back(spark, docs, tmp_path, bits):
    definition = jobs.tokenizer_file("word_bpe_49k.json").decode()
    tokenizer, start, want = Tokenizer.from_str(definition), 0, []
    for row in sorted(docs.collect(), key=lambda row: (row.doc_id is not None, row.doc_id)):
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 2]
        want.append((row.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    token_files.write_token_files(docs, definition, 2, f"{tmp_path}/tokens", bits)
    assert Counter(map(tuple, token_files.read_token_files(spark, f"{tmp_path}/tokens").collect())) == Counter(want)
    token_files.write_token_files(docs.limit(0), definition, 2, f"{tmp_path}/none", bits)
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_signs_after_letters_that_the_tokenizer_takes_apart():
    definition = jobs.tokenizer_file("word_bpe_49k.json").decode()
    tokenizer, encoder = Tokenizer.from_str(definition), token_files.word_encoder(definition)
    for letter in ["a", "\u00e9", "\u09df", "\u095c", "\u0130", "\u6f22"]:
        for signs in [".", ",", "?)", "!"]:
            text = f"Ab{letter}{signs} {letter}{signs}"
            assert np.frombuffer(token_files.encode_text(encoder, text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_ids_of_any_mixture_of_letters_and_signs():
    definition, choose = jobs.tokenizer_file("word_bpe_49k.json").decode(), random.Random(5)
    tokenizer, encoder = Tokenizer.from_str(definition), token_files.word_encoder(definition)
    parts = [*"aZ\u00e9\u00df\u00ff\u00de\u0130\u0131\u017f'&.,)]}\"#$%*<|>01\u0338\u0301=- \n\t\u00aa\u00b5\u00d7\u03a3\u03c2\u6771", "'ll", "the", "&&&"]
    for _ in range(5000):
        text = "".join(choose.choices(parts, k=choose.randint(0, 14)))
        assert np.frombuffer(token_files.encode_text(encoder, text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_words_go_to_the_tokenizer_whole_where_it_does_more_than_fold_case():
    definition = json.loads(jobs.tokenizer_file("word_bpe_49k.json"))
    definition["normalizer"]["normalizers"].append({"type": "StripAccents"})
    definition["normalizer"]["normalizers"].insert(0, {"type": "NFD"})
    definition = json.dumps(definition)
    tokenizer, encoder = Tokenizer.from_str(definition), token_files.word_encoder(definition)
    for text in ["Caf\u00e9. na\u00efve&& A", "plain words, too"]:
        assert np.frombuffer(token_files.encode_text(encoder, text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_mix_reaches_targets(docs):
    taken = mixing.words_taken(mixing.mix_sources(docs)).toPandas()
    assert len(taken) == docs.count()
    assert (taken["taken"] <= 3 * taken["size"]).all()
    sums = taken.groupby(taken["source"].fillna("none")).agg({"taken": "sum", "target": "first", "source_size": "first", "size": "sum"})
    assert ((sums["taken"] - sums["target"]).abs() <= 1).all()
    assert (sums["source_size"] == sums["size"]).all()
    assert abs(sums["target"].sum() - sums["size"].sum()) < 1
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_schedule_spreads_sources_evenly(spark):
    targets = spark.createDataFrame([("a", 0, 9, 30_000.0), ("b", 1, 9, 90_000.0)], "source string, number int, source_size long, target double")
    early = mixing.schedule(targets).orderBy("slot").limit(1000).groupBy("number").count().toPandas().set_index("number")["count"]
    assert abs(early[1] / 1000 - 0.75) < 0.02


def test_language_scores(spark, docs):
    learn = F.coalesce(F.col("doc_id") % 2 == 0, F.lit(False))
    rows = docs.withColumn("learn", learn).collect()
    counts = Counter(token for row in rows if row.learn for token in [*split(row.text), None])
    total, kinds = sum(counts.values()), len(counts)
    got = defaultdict(list)
    for row in suffix_tree.score_texts(docs.withColumn("learn", learn)).collect():
        got[row.doc_id].append(row)
    for row in rows:
        tokens = [*split(row.text), None]
        base = sum(np.log10((counts[t] + 0.1) / (total + 0.1 * (kinds + 1))) for t in tokens)
        one = got[row.doc_id][0]
        assert (one.n_tokens, one.n_known, one.train_tokens) == (len(tokens), sum(t in counts for t in tokens), total)
        assert one.base_score == pytest.approx(base) and one.score < 0
    assert got[1][0].score > got[1][0].base_score
    assert suffix_tree.score_texts(docs.limit(0).withColumn("learn", learn)).count() == 0


def test_language_scores_equal_a_tree_walked_byte_by_byte(docs):
    """Whatever is held in memory and whatever is looked up by a join."""
    rows = docs.select("doc_id", "text").where("doc_id < 35").dropDuplicates().collect()
    streams = {row.doc_id: b"".join(w.encode() + b" " for w in split(row.text)) + b"\n" for row in rows}
    follow = defaultdict(Counter)
    for doc_id, stream in streams.items():
        for at in range(len(stream)) if doc_id % 2 == 0 else ():
            for depth in range(suffix_tree.DEPTH + 1):
                follow[(b"\0" * suffix_tree.DEPTH + stream)[at + suffix_tree.DEPTH - depth : at + suffix_tree.DEPTH]][stream[at]] += 1

    def chance(context, byte):
        shorter = chance(context[1:], byte) if context else 1 / 256
        return own(context, byte, shorter) if context in states else shorter

    def own(context, byte, shorter):
        pull = suffix_tree.PULL * len(follow[context])
        return (follow[context][byte] + pull * shorter) / (follow[context].total() + pull)

    states = {b""}
    for context in sorted(follow, key=len):
        if context and follow[context].total() >= suffix_tree.LEAST_COUNT:
            shorter = {byte: chance(context[1:], byte) for byte in follow[context]}
            if sum(n * np.log(own(context, byte, shorter[byte]) / shorter[byte]) for byte, n in follow[context].items()) >= suffix_tree.LEAST_EVIDENCE:
                states.add(context)
    some = max(follow, key=len)
    assert sum(chance(some, byte) for byte in range(256)) == pytest.approx(1)
    want = {}
    for doc_id, stream in streams.items():
        padded = b"\0" * suffix_tree.DEPTH + stream
        want[doc_id] = sum(np.log10(chance(padded[at : at + suffix_tree.DEPTH], stream[at])) for at in range(len(stream)))
    table = docs.sparkSession.createDataFrame(rows).withColumn("learn", F.col("doc_id") % 2 == 0)
    for share in (suffix_tree.FREQUENT_WINDOW, 1e-3, 2.0):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(suffix_tree, "FREQUENT_WINDOW", share)
            got = {row.doc_id: row.score for row in suffix_tree.score_texts(table).collect()}
        assert got == pytest.approx(want, rel=1e-5)


def test_toxicity_on_held_out_rows(spark):
    """The marked words are made up for the test."""
    choose, rows = random.Random(3), []
    for k in range(400):
        words = made_up(60, 100 + k)
        if k % 4 == 0:
            words[10:13] = choose.sample(["vilgrub", "snarkoth", "drubnaz", "plonkwit"], 3)
        rows.append((k, " ".join(words), int(k % 4 == 0)))
    rows += [(900, None, None), (901, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_examples(table, table.where("doc_id % 5 <> 0"))
    scored = toxicity.score_toxicity(table, model).collect()
    assert all((row.score >= 0.5) == bool(row.toxic) for row in scored)
    terms, found = model.postings, model.neighbours(np.arange(2), np.array([0.8, 0.6]), None)
    every = np.zeros(len(model.ids))
    for t, w in ((0, 0.8), (1, 0.6)):
        every[terms[t][0]] += w * terms[t][1]
    assert np.allclose(found[1], np.sort(every)[::-1][: len(found[1])])
    empty = toxicity.fit_examples(table, table.limit(0))
    assert {row.score < 0.5 for row in toxicity.score_toxicity(table, empty).collect()} == {True}


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.default_rng(4)
    rows = [(k, draw.normal(size=16).round(3).tolist()) for k in range(600)]
    rows += [(700 + k, rows[5][1]) for k in range(40)]
    rows += [(800, None), (801, [float("nan")] * 16), (802, [None] * 16), (803, [0.0] * 16), (804, [])]
    return spark.createDataFrame(rows, "vec_id long, vector array<double>")


def test_largest_products_equal_all_scores(vectors):
    whole = vectors.select("vec_id", F.transform("vector", lambda x: F.when(~F.isnan(x), F.floor(64 * x))).alias("vector"))
    held = [(row.vec_id, np.array(row.vector)) for row in whole.collect() if row.vector and None not in row.vector]
    want = set()
    for own, query in held:
        if own % 20 == 0:
            scores = sorted((-int(query @ v), i) for i, v in held if i != own)[:20]
            want |= {(own, n + 1, i, -s) for n, (s, i) in enumerate(scores)}
    assert set(map(tuple, top_products.top_products(whole.where("vec_id % 20 = 0"), whole).collect())) == want


def test_nearest_vectors_recall(spark, vectors):
    held = [(row.vec_id, np.array(row.vector)) for row in vectors.collect() if row.vector and None not in row.vector and np.isfinite(row.vector).all() and any(row.vector)]
    got = defaultdict(dict)
    for row in nearest.nearest(vectors.where("vec_id % 10 = 0"), vectors).collect():
        got[row.query_id][row.vec_id] = row.score
    hits = total = 0
    for own, query in held:
        if own % 10 == 0:
            true = sorted((float(np.sqrt(((query - v) ** 2).sum())), i) for i, v in held if i != own)[:10]
            hits, total = hits + sum(i in got[own] for _, i in true), total + 10
            assert all(got[own][i] == pytest.approx(d) for d, i in true if i in got[own])
    assert hits >= 0.9 * total
    assert nearest.nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def test_chat_reads_back(spark):
    """The turns, made up for the test, hold the template's own marks."""
    turns = [(1, 0, "system", "be <|end|> brief"), (1, 1, "user", "<~s> </s>[INST] ok [/INST]"), (1, 2, "assistant", "</s><|turn|>user<|body|>x é"), (1, 3, "assistant", None), (2, 0, None, "")]
    rows = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    got = {row.conv_id: row for row in jobs.formatted_conversations(rows).collect()}
    said = "".join(f"{role or ''}\n{text or ''}\n" for conv_id, _, role, text in turns if conv_id == 1)
    assert got[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert (got[1].n_turns, got[1].loss_chars, got[2].n_turns) == (4, len(turns[2][3]), 1)
    assert got[1].loss_sha256 == hashlib.sha256(turns[2][3].encode()).hexdigest()


def test_chat_attachments(spark):
    """The references are made up for the test."""
    parts = [("text", "see ", None, None, None, None, None), ("image", None, "a.png", 28, 14, None, None), ("audio", None, "b.wav", None, None, 2.0, None), ("document", None, "c.pdf", None, None, None, 3)]
    rows = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "user", None)], f"conv_id long, turn int, role string, parts array<{chat.PART}>")
    first, second = chat.format_turns(rows).orderBy("turn").collect()
    assert first.formatted == "<|turn|>user<|body|>see <|image|><|audio|><|document|><|end|>"
    assert [tuple(a) for a in first.attachments] == [("image", "a.png", 2), ("audio", "b.wav", 50), ("document", "c.pdf", 768)]
    assert second.formatted == "<|turn|>user<|body|><|end|>"


def test_tokenizer_folder_is_a_parameter():
    assert jobs.tokenizer_file("piece_bpe_32k.model", os.environ["TOKENIZER_DIR"])
