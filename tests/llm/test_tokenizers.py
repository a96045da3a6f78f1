"""Byte-pair encoding, token alignment and the filter audit against plain versions on small made-up documents."""

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate, permutations

import numpy as np
import pandas as pd
import pytest

from tripframe.llm import alignment, byte_pairs, filter_audit
from tripframe.llm.tokens import TextEncoder

SCHEMA = "doc_id long, text string, lang string, ids string, n long"


def file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    """Invented texts: random letters, long runs, control strings of tokenizers, other scripts."""
    rng = random.Random(3)
    odd = [None, "", " ", "  \n ", "a▁b", "<|endoftext|> <s>", "aaaa" * 400, " " * 300, "中文 😀 é", "tab\t\x1c end "]
    return odd + ["".join(rng.choices("aab cdeioust\n  éß中😀", k=rng.randint(0, 200))) for _ in range(150)] + ["again and again"] * 3


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(None if i == 20 else i - i % 50 // 49, t, "x", "y", i) for i, t in enumerate(texts)]  # one id missing, some repeated
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def test_byte_pairs_agree_with_the_public_tokenizer(spark, docs, texts):
    import tiktoken

    path = file("byte_bpe_50k.tiktoken")
    ranks = byte_pairs.byte_pairs(path, byte_pairs.SPLIT).ranks
    plain = tiktoken.Encoding("plain", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    got = byte_pairs.decode_documents(byte_pairs.encode_documents(docs, path), path).collect()
    expected = Counter((tuple(plain.encode_ordinary(t or "")), (t or "").encode()) for t in texts)
    assert Counter((tuple(np.frombuffer(r["ids"], "<u4").tolist()), bytes(r["decoded"])) for r in got) == expected
    assert byte_pairs.encode_documents(docs.limit(0), path).count() == 0


def test_pairs_of_lower_rank_that_a_join_makes_come_first(tmp_path):
    """A made-up vocabulary in which joining "bc" makes a pair that goes before the next "bc"."""
    import base64

    tokens = [bytes([b]) for b in range(256)] + [b"bcb", b"bc", b"cb", b"aa", b"aaa"]
    path = tmp_path / "ranks"
    path.write_bytes(b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(tokens)))
    encoder = byte_pairs.BytePairs(str(path), r"\S+|\s+")
    rank = {t: i for i, t in enumerate(tokens)}

    def plain(word: bytes) -> list[int]:
        parts = [word] if word in rank else [bytes([b]) for b in word]
        while found := [(rank[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in rank]:
            i = min(found)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [rank[p] for p in parts]

    rng = random.Random(1)
    words = ["".join(rng.choices("abc", k=rng.randint(1, 40))) for _ in range(500)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(words)] == [plain(w.encode()) for w in words]


def test_a_word_of_the_last_generation_is_not_merged_again():
    encode, merged = TextEncoder(file("word_bpe_49k.json"), word_level=True, remember=3), []
    merge = encode._merge
    encode._merge = lambda word: merged.append(word) or merge(word)
    first, *_, again = [encode([text]) for text in ("red green blue", "grey", "pink black white", "red green blue")]
    assert first == again and sorted(merged) == sorted("red green blue grey pink black white".split())


def plain_alignment(text):
    """Numbers, groups and links by comparing every token with every other."""
    import sentencepiece
    from tokenizers import Tokenizer

    aligner = alignment.aligner(file("byte_bpe_50k.json"), file("piece_bpe_32k.model"))
    whole = Tokenizer.from_file(file("byte_bpe_50k.json"))
    whole.encode_special_tokens = True
    sides = [
        (whole.encode(f" {text}", add_special_tokens=False).ids, aligner._tokens_a),
        (sentencepiece.SentencePieceProcessor(model_file=file("piece_bpe_32k.model")).encode(text or ""), aligner._tokens_b),
    ]
    if not text or any(b"".join(names[i] for i in ids) != f" {text}".encode() for ids, names in sides):
        return (0, 0, 0, 0, ""), []
    a, b = ([(end - len(names[i]), end, i) for i, end in zip(ids, accumulate(len(names[i]) for i in ids))] for ids, names in sides)
    links = [(i, j) for s, e, i in a for t, f, j in b if s < f and t < e]
    groups, start = [], 0
    for end in sorted({e for _, e, _ in a} & {e for _, e, _ in b}):
        groups.append("|".join(",".join(str(i) for s, _, i in side if start <= s < end) for side in (a, b)))
        start = end
    return (len(a), len(b), len(groups), len(links), ";".join(groups)), links


@pytest.mark.parametrize("common", [0, 40, 1 << 20])
def test_alignment_and_corpus_counts(spark, docs, texts, tmp_path, common):
    docs = docs.where("doc_id % 3 = 0 or n < 20")
    aligned = alignment.align_documents(docs, file("byte_bpe_50k.json"), file("piece_bpe_32k.model"))
    aligned.write.parquet(str(tmp_path / "aligned"))
    aligned = spark.read.parquet(str(tmp_path / "aligned"))
    alignment.count_links(aligned, 32000).write.parquet(str(tmp_path / "links"))
    got = alignment.score_links(aligned, spark.read.parquet(str(tmp_path / "links")), common).collect()
    plain = [plain_alignment(r["text"]) for r in docs.collect()]
    total = Counter(link for _, links in plain for link in links)
    best = Counter()
    for (_, b), n in total.items():
        best[b] = max(best[b], n)
    expected = Counter((*row, sum(total[x] == best[x[1]] for x in links), sum(total[x] for x in links)) for row, links in plain)
    columns = ["n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
    assert Counter(tuple(r[c] for c in columns) for r in got) == expected


def test_words_that_their_pieces_do_not_spell_are_marked():
    """Made-up texts; the second holds the sign that the piece tokenizer writes for a space."""
    align = alignment.aligner(file("byte_bpe_50k.json"), file("piece_bpe_32k.model"))
    assert [spelled for _, spelled in align._encode_b([" plain words ", " a\u2581b and more"])] == [True, False]


def test_overlaps_in_short_pieces():
    rng = np.random.default_rng(4)
    for steps in (1, 3, 512):
        a, b = (np.append(np.flatnonzero(rng.random(300) < p) + 1, 301) for p in (0.4, 0.3))
        links = {(i, j) for i in range(len(a)) for j in range(len(b)) if (a[i - 1] if i else 0) < b[j] and (b[j - 1] if j else 0) < a[i]}
        found = alignment.overlaps(a, b, steps)
        assert sorted(links) == list(zip(found[0].tolist(), found[1].tolist()))
        assert [a[i] == b[j] for i, j in zip(found[0], found[1])] == found[2].tolist()


def test_filter_audit_with_ids_that_arrive_out_of_order(spark, tmp_path):
    """Copies whose least id comes last must be counted again; made-up documents in five files."""
    rng = random.Random(9)
    words = [f"w{i}" for i in range(400)]
    kinds = [None, "", "SHOUT", "pay $5"] + [" ".join(rng.choices(words[: rng.choice([50, 400])], k=rng.choice([20, 250]))) for _ in range(12)]
    rows = pd.DataFrame([(i, rng.choice(kinds), rng.choice([None, "en", "de"]), 1) for i in range(300)], columns=["doc_id", "text", "lang", "part"])
    labels = pd.DataFrame({"doc_id": range(0, 300, 2), "quality": [i % 3 % 2 for i in range(150)], "toxic": [i % 5 // 4 for i in range(150)]})
    (tmp_path / "documents.parquet").mkdir()
    for i in range(5):
        rows[rows["doc_id"] // 60 == 4 - i].to_parquet(tmp_path / "documents.parquet" / f"{i}.parquet", index=False)
    labels.to_parquet(tmp_path / "labels.parquet", index=False)
    got = filter_audit.filter_interactions(spark, str(tmp_path), batches=5).collect()

    text, part = rows["text"].fillna(""), rows["lang"].fillna("")
    first = rows.groupby(text)["doc_id"].transform("min")
    failed = [filter_audit.failed_filters(t) + "E" * (i > j) for t, i, j in zip(text, rows["doc_id"], first)]
    good, toxic = (set(labels["doc_id"][labels[c] == 1]) for c in ("quality", "toxic"))
    expected, shares = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for p in set(part):
            left = [(f, i) for f, i, q in zip(failed, rows["doc_id"], part) if q == p]
            every = left
            for step, letter in enumerate(order, 1):
                gone, left = [x for x in left if letter in x[0]], [x for x in left if letter not in x[0]]
                redundant = sum(letter in f for f, _ in every) - len(gone)
                alone = sum(f == letter for f, _ in every)
                shares[p, letter] += len(gone)
                expected[p, order, step] = (len(left), len(gone), redundant, alone, sum(i in good for _, i in gone), sum(i in toxic for _, i in gone))
    columns = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
    assert {(r["part"], r["filter_order"], r["step"]): tuple(r[c] for c in columns) for r in got} == expected
    assert all(r["shapley"] == shares[r["part"], r["filter_order"][r["step"] - 1]] for r in got)


def test_failed_filters():
    assert filter_audit.failed_filters(None) == "A"
    assert filter_audit.failed_filters("ABC $") == "ACD"
    assert filter_audit.failed_filters("a " * 200) == "B"
    assert filter_audit.failed_filters(" ".join(map(str, range(200)))) == ""
