"""Text operators against plain versions on small made-up documents."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tripframe.llm import contamination, language, lines, packing, phrases, quality, repeats, simhash, substrings, token_files, tokens

SCHEMA = "doc_id long, text string, lang string, source string, `kept` int, `hash` string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    """Texts with copies, shared passages, repeats and oddities, all invented."""
    rng = random.Random(5)
    words = [a + b for a in ("ba", "ke", "ti", "zo", "ñu", "é") for b in ("", "ra", "ns", "l.", "k,", "m")]
    line = lambda: " ".join(rng.choices(words, k=rng.randint(4, 12)))
    shared = "\n".join(line() for _ in range(5))
    texts = ["\n".join(line() for _ in range(rng.randint(1, 25))) for _ in range(40)]
    texts += [f"{line()}\n{shared}\n{line()}" for _ in range(6)]
    texts += [texts[0]] * 5 + [texts[1].replace("ke", "KE", 1), texts[2] + " end"]
    texts += [None, "", " \n\t ", "one", "two words", "ab " * 400, "x" * 300, "\n\n\n\n", "Tab\tand\x1codd\xa0space 中文 <|endoftext|>", line() * 300]
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "aa", None if i % 5 == 0 else "s", i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_quality_measures_and_base_rules(docs, texts):
    for text in texts:
        found = WORD.findall(text or "")
        phrases_ = Counter(zip(found, found[1:], found[2:]))
        covered = {i + k for i in range(len(found) - 2) if phrases_[tuple(found[i : i + 3])] > 1 for k in range(3)}
        with_word = [x for x in (text or "").split("\n") if WORD.search(x)]
        got = quality.measure_text(text)
        assert got[:2] == (len(found), sum(map(len, found)))
        assert got[3:] == (len(with_word) - len(set(with_word)), len(covered), len(with_word))
    kept = quality.filter_documents(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {
        i for i, t in enumerate(texts) if (m := quality.measure_text(t))[0] >= 50 and 100 * m[4] <= 50 * m[0]
    }


def test_quality_fences_follow_the_source(spark):
    text = lambda i, symbols: " ".join(f"w{i}x{k}" + "#" * (k < symbols) for k in range(60))
    rows = [(i, text(i, 0), "aa", "prose") for i in range(60)] + [(60, text(60, 40), "aa", "prose")]
    rows += [(100 + i, text(i, 40), "bb", "code") for i in range(60)]
    kept = {r["doc_id"] for r in quality.filter_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert kept == {*range(60), *range(100, 160)}


def test_junk_does_not_raise_its_own_limit(spark):
    # all texts are made up; junk has symbols between its words
    text = lambda i, symbols: " ".join(f"w{i}x{k}" + "#" * (k < symbols) for k in range(60))
    good = [(i, text(i, 0), "aa", f"s{i % 15}") for i in range(90)]
    alone = [(100, text(100, 40), "aa", "alone"), (101, text(101, 40), "zz", "alone"), (102, text(102, 40), None, None)]
    part = [(110 + i, text(i, 40), "aa", "s1") for i in range(3)]
    hot = [(200 + i, text(i, 30 + i % 30), "aa", "hot") for i in range(60)]
    schema = "doc_id long, text string, lang string, source string"
    for junk in (alone, part, hot, alone + part + hot):
        kept = quality.filter_documents(spark.createDataFrame(good + junk, schema)).collect()
        assert {r["doc_id"] for r in kept} == set(range(90))


def test_repeated_lines_go_but_for_the_first(docs, texts):
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        parts, covered = (text or "").split("\n"), set()
        for k in range(len(parts) - 2):
            window = "\n".join(parts[k : k + 3])
            if window.strip():
                covered |= {k, k + 1, k + 2} if window in seen else set()
                seen.add(window)
        expected[i] = ("\n".join(x for k, x in enumerate(parts) if k not in covered) if covered else text, len(covered))
    got = by_id(lines.remove_repeated_lines(docs, removed="cut"))
    assert {i: (r["text"], r["cut"]) for i, r in got.items()} == expected


def test_short_texts_go_when_an_earlier_one_is_the_same(spark):
    texts = ["one line", "two\nlines", "one line", "two\nlines", "two", "one line\ntwo\nlines", " \n", " \n", "", "", None]
    got = by_id(lines.remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), removed="cut"))
    assert {i: (r["text"], r["cut"]) for i, r in got.items()} == dict(enumerate((t, 0) for t in texts)) | {2: ("", 1), 3: ("", 2)}


def test_simhash_groups(docs, texts):
    prints = {}
    for i, text in enumerate(texts):
        found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(found[k : k + 3]) for k in range(len(found) - 2)] or ([" ".join(found)] if found else [])
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and group[b] < group[a]:
                    group[a], changed = group[b], True
    got = by_id(simhash.duplicate_groups(docs))
    assert {i: r["fingerprint"] % (1 << 64) for i, r in got.items()} == prints
    assert {i: r["component_id"] for i, r in got.items()} == group
    kept = simhash.drop_near_duplicates(docs)
    assert {r["doc_id"] for r in kept.collect()} == set(group.values()) and kept.columns == docs.columns


def test_close_pairs_misses_no_distance(spark):
    rng = random.Random(2)
    base = [rng.getrandbits(64) for _ in range(20)]
    every = {b ^ sum(1 << k for k in rng.sample(range(64), d)) for b in base for d in (0, 1, 2, 3, 4, 5)}
    signed = {x - (1 << 64) if x >> 63 else x for x in every}
    got = {(r["a"], r["b"]) for r in simhash.close_pairs(spark.createDataFrame([(x,) for x in signed], "f long")).collect()}
    near = lambda a, b: ((a ^ b) % (1 << 64)).bit_count() <= 3
    assert got == {(a, b) for a in signed for b in signed if a < b and near(a, b)}


@pytest.mark.parametrize("chunk", [1_000, 2_000_000])
def test_repeated_substrings_and_phrases(docs, texts, chunk, monkeypatch):
    monkeypatch.setattr(repeats, "CHUNK_BYTES", chunk)
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone, windows = bytearray(len(data)), [data[k : k + 50] for k in range(len(data) - 49)]
        for k, w in enumerate(windows):
            if w in seen:
                gone[k : k + 50] = b"\1" * 50
        seen.update(windows)
        kept = bytes(x for x, g in zip(data, gone) if not g)
        expected[i] = (len(data), len(data) - len(kept), len(re.findall(b"\1+", gone)), kept)
    got = by_id(substrings.remove_repeated_substrings(docs))
    assert {i: tuple(r)[1:] for i, r in got.items()} == expected
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        found = WORD.findall(text or "")
        gone, windows = [False] * len(found), [tuple(found[k : k + 13]) for k in range(len(found) - 12)]
        for k, w in enumerate(windows):
            if w in seen:
                gone[k : k + 13] = [True] * 13
        seen.update(windows)
        expected[i] = (len(found), sum(gone), " ".join(x for x, g in zip(found, gone) if not g).encode())
    got = by_id(phrases.remove_repeated_phrases(docs))
    assert {i: tuple(r)[1:] for i, r in got.items()} == expected


def test_rows_that_share_an_id(spark):
    rng = random.Random(8)
    a, b, c = (" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(40)) for _ in range(3))
    rows = [(1, a), (1, a), (1, b), (2, a), (2, c), (2, c), (3, c)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for found in (substrings.remove_repeated_substrings(docs), phrases.remove_repeated_phrases(docs)):
        kept = Counter((r["doc_id"], bytes(r["kept"]).decode()) for r in found.collect())
        assert kept == Counter([(1, a), (1, a), (1, b), (2, ""), (2, c), (2, c), (3, "")])
    assert sorted(map(tuple, simhash.drop_near_duplicates(docs).collect())) == sorted([(1, a), (1, b), (2, c)])


@pytest.fixture(scope="module")
def tokenizer_files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "word_bpe_49k.json")


def whole_ids(path, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_encoder_equals_the_tokenizer(texts, tokenizer_files):
    rng = random.Random(3)
    odd = [*"ab Z'sdtlrevm \n\t\r\x0b\x1c\x85\xa0.,!_09²½ªßéĀİſʯΣ中", "̈", "<|endoftext|>", "'ll"]
    cases = texts + ["".join(rng.choices(odd, k=rng.randint(0, 30))) for _ in range(2000)]
    for path, word_level in zip(tokenizer_files, (False, True)):
        encode = tokens.TextEncoder(path, word_level, remember=100)
        assert [np.frombuffer(x, "<u4").tolist() for x in encode(cases)] == whole_ids(path, cases)


def test_packing_places_each_token_once(docs, texts, tokenizer_files):
    rows = packing.pack_documents(docs, tokenizer_files[1], size=64).collect()
    expected = [[*ids, packing.END_OF_DOCUMENT] for ids in whole_ids(tokenizer_files[1], texts)]
    found, filled = {i: [] for i in range(len(texts))}, Counter()
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["start"])):
        assert r["start"] == len(found[r["doc_id"]]) and r["doc_tokens"] == len(expected[r["doc_id"]])
        found[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
    assert found == dict(enumerate(expected))
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled[r["sequence_id"]]
        filled[r["sequence_id"]] += len(r["ids"]) // 4
    assert all(n <= 64 and n & (n - 1) == 0 for n in filled.values())


def test_fill_finds_the_closest_sum():
    rng = random.Random(4)
    for _ in range(200):
        counts = Counter(rng.choices(range(1, 30), k=rng.randint(0, 8)))
        room, sums = rng.randint(1, 60), {0}
        for length in counts.elements():
            sums |= {s + length for s in sums if s + length <= room}
        used = packing.fill(room, counts)
        assert sum(used.elements()) == max(sums) and used <= counts


def test_token_files_round_trip(docs, texts, tokenizer_files, tmp_path):
    folder = str(tmp_path / "files")
    index = token_files.write_token_files(docs, folder, tokenizer_files[0], size=16)
    got, at = by_id(token_files.read_documents_back(folder, index)), 0
    for i, ids in enumerate(whole_ids(tokenizer_files[0], texts)):
        ids = [*ids, token_files.END_OF_DOCUMENT]
        assert (got[i]["start"], got[i]["n_tokens"], got[i]["ids_crc32"]) == (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)


def test_contamination_finds_copies_and_close_copies(spark):
    rng = random.Random(6)
    text = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    items = [text(60), text(20), "too short", None, text(30)]
    edited = items[0].split()
    edited[30] = "changed"
    passages = {0: items[0].upper(), 1: " ".join(edited), 2: items[1], 4: " ".join(items[4].split()[:12]), 5: None, 6: "", 7: "too short"}
    rows = [(i, p and f"{text(40)} {p}\n{text(40)}") for i, p in passages.items()] + [(8, items[4]), (None, items[4])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r for r in contamination.find_contamination(docs, benchmark).collect()}
    assert set(found) == {(0, 0), (1, 0), (2, 1), (8, 4)}
    assert found[0, 0]["similarity"] == 1 and found[0, 0]["first_word"] == 40 and 0.8 <= found[1, 0]["similarity"] < 1
    assert {r["doc_id"] for r in contamination.drop_contaminated(docs, benchmark).collect()} == {4, 5, 6, 7}


def test_contamination_equals_a_comparison_of_all_windows(spark):
    """Made-up items that share phrases, hidden in texts with words changed, added and left out."""
    rng = random.Random(12)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    phrase = [word() for _ in range(9)]
    items = [[word() for _ in range(n)] + phrase + [word() for _ in range(n)] for n in (12, 12, 25, 40)] + [phrase]
    texts = []
    for i in range(60):
        passage = list(items[i % 5])
        for _ in range(i // 15):
            at = rng.randrange(len(passage))
            passage[at : at + rng.randint(0, 1)] = [word()] * rng.randint(0, 1)
        texts.append([word() for _ in range(i % 7)] + passage + [word() for _ in range(i % 4)])
    shingles = lambda words: [tuple(words[i : i + 5]) for i in range(len(words) - 4)]

    def alike(a: list, b: list) -> float:
        shared = (Counter(a) & Counter(b)).total()
        return shared / (len(a) + len(b) - shared)

    # The best whole window, and the best if a text may end within one.
    whole, cut = {}, {}
    for d, text in enumerate(map(shingles, texts)):
        for k, item in enumerate(map(shingles, items)):
            scores = [alike(text[i : i + len(item)], item) for i in range(len(text))]
            whole[d, k], cut[d, k] = max(scores[: max(1, len(text) - len(item) + 1)]), max(scores)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate([*items, items[0]])], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["similarity"] for r in contamination.find_contamination(docs, benchmark).collect()}
    assert {d for d, k in found if k == 5} == {d for d, k in found if k == 0}  # the repeated item
    assert {pair for pair, x in whole.items() if x >= 0.8} <= set(found)
    assert all(max(0.8, whole[d, k]) - 1e-9 <= x <= cut[d, k] + 1e-9 for (d, k), x in found.items() if k < 5)


def test_rows_without_an_id_are_checked(spark):
    rng = random.Random(9)
    a, b, c = (" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(40)) for _ in range(3))
    docs = spark.createDataFrame([(None, a), (None, b), (None, b), (1, c), (None, c), (1, a), (None, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(0, a)], "item_id long, text string")
    rest = contamination.drop_contaminated(docs, benchmark)
    assert Counter(map(tuple, rest.collect())) == Counter([(None, b), (None, b), (1, c), (None, c), (None, None)])
    assert Counter(map(tuple, simhash.drop_near_duplicates(rest).collect())) == Counter([(None, b), (1, c), (None, None)])


def test_language_is_learned_and_held_out(spark):
    rng = random.Random(7)
    alphabets = {"xx": "abcde ", "yy": "efghi ", "zz": "ñöabg "}
    rows = [(i, "".join(rng.choices(a, k=rng.randint(30, 400))), label) for i in range(60) for label, a in alphabets.items()]
    model = language.train(spark.createDataFrame(rows[:120], "doc_id long, text string, lang string"), "text", "lang")
    tests = rows[120:] + [(0, None, "und"), (1, "", "und"), (2, "12 !?", "und"), (3, "abcd " * 20_000, "xx")]
    df = spark.createDataFrame(tests, "doc_id long, text string, lang string")
    got = df.select("lang", language.language_of(model)(F.col("text")).alias("p")).collect()
    assert sum(r["lang"] == r["p"]["lang_pred"] for r in got) >= 0.95 * len(got)
    assert all(0 <= r["p"]["score"] <= 1 for r in got)
    assert all(r["p"]["lang_pred"] == "und" for r in got if r["lang"] == "und")


def test_language_gradients_match_differences():
    model = language.LanguageModel(["a", "b"], seed=1)
    for weights in (*model.parts, model.out):
        for name in weights:
            weights[name] = weights[name].astype(np.float64)
    steps, target = np.random.default_rng(0).integers(97, 100, (6, 4)), np.array([0, 1, 1, 0])
    loss = lambda: -model.position_scores(steps)[:, np.arange(4), target].mean()
    for weights, gradient in model.gradients(steps, target):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        kept, losses = weights[at], []
        for step in (1e-2, -1e-2):
            weights[at] = kept + step
            losses.append(loss())
        weights[at] = kept
        assert gradient[at] == pytest.approx((losses[0] - losses[1]) / 2e-2, rel=0.05, abs=1e-4)


def test_empty_tables(empty, tokenizer_files, tmp_path):
    folder = str(tmp_path / "none")
    assert language.train(empty, "text", "lang") is None
    for df in (
        quality.filter_documents(empty), lines.remove_repeated_lines(empty), simhash.drop_near_duplicates(empty),
        substrings.remove_repeated_substrings(empty), phrases.remove_repeated_phrases(empty), packing.pack_documents(empty, tokenizer_files[1]),
        token_files.read_documents_back(folder, token_files.write_token_files(empty, folder, tokenizer_files[0])),
        contamination.drop_contaminated(empty, empty.withColumnRenamed("doc_id", "item_id")),
    ):
        assert df.count() == 0


def test_checksums_of_what_is_kept(docs):
    kept = by_id(phrases.remove_repeated_phrases(docs).withColumn("sum", F.sha2("kept", 256)))
    assert all(r["sum"] == hashlib.sha256(r["kept"]).hexdigest() for r in kept.values())


def test_lines_of_rows_that_share_or_lack_an_id(spark):
    """Made-up rows: a passage stays once, and text that occurs nowhere else always stays."""
    shared = "p\nq\nr"
    rows = [
        (1, f"{shared}\nfirst"), (2, f"one\n{shared}"), (2, "s\nt\nu"), (2, None), (2, "s\nt\nu"), (None, f"{shared}\nlast"),
        (None, "a\nb\nc"), (None, "a\nb\nc\nd"), (3, "v\nw\nx\nv\nw\nx"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = Counter((r["doc_id"], r["text"]) for r in lines.remove_repeated_lines(docs).collect())
    certain = [(1, f"{shared}\nfirst"), (2, "one"), (2, "s\nt\nu"), (2, None), (2, "s\nt\nu"), (None, "last"), (3, "v\nw\nx")]
    either = [[(None, "a\nb\nc"), (None, "d")], [(None, ""), (None, "a\nb\nc\nd")]]
    assert got in [Counter(certain + rest) for rest in either]
