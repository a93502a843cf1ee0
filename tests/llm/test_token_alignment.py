"""Aligned tokens against the two tokenizer libraries, text by text and link by link."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from labprep.llm.token_alignment import Aligner, byte_characters, count_links, stretches

#: Odd texts made up for the test: special strings, other scripts, replaced characters, white space of all kinds.
ODD = [None, "", " ", "  two  spaces ", "end <|endoftext|> x", "日本語のテキスト", "a\n\nb\r\n c\t", "piece ▁ mark", "it's 3.14,", "naïve\u00a0é", "x" * 300,
       "\x00 zero", "tail \n", "👩‍🔬 ok"]


def model(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_bytes():
    a, b = Tokenizer.from_file(model("byte_bpe_50k.json")), SentencePieceProcessor(model_file=model("piece_bpe_32k.model"))
    a.encode_special_tokens = True
    byte = byte_characters()

    def spans(text: str):
        """Begin, end and id of each token; None unless both spell the text."""
        both = ([(i, bytes(byte[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids],
                [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
                 for i in b.encode(text)])
        if any(b"".join(t for _, t in tokens) != (" " + text).encode() for tokens in both):
            return None
        out = []
        for tokens in both:
            end, placed = 0, []
            for i, t in tokens:
                placed.append((end, end := end + len(t), i))
            out.append(placed)
        return out

    return spans


def by_definition(texts: list[str | None]) -> list[tuple]:
    spans, found, texts_with = token_bytes(), [], Counter()
    for text in texts:
        both = spans(text) if text else None
        links = Counter((x[2], y[2]) for x in both[0] for y in both[1] if x[0] < y[1] and y[0] < x[1]) if both else Counter()
        texts_with.update(links.keys())
        found.append((both, links))
    best = Counter()
    for (a, _), n in texts_with.items():
        best[a] = max(best[a], n)
    out = []
    for both, links in found:
        if not both:
            out.append((0, 0, 0, 0, 0, 0, ""))
            continue
        cuts = sorted({t[1] for t in both[0]} & {t[1] for t in both[1]})
        groups = ";".join("|".join(",".join(str(t[2]) for t in side if before < t[1] <= cut) for side in both)
                          for before, cut in zip([0, *cuts], cuts))
        out.append((len(both[0]), len(both[1]), len(cuts), links.total(), sum(n for k, n in links.items() if texts_with[k] == best[k[0]]),
                    sum(n * texts_with[k] for k, n in links.items()), hashlib.sha256(groups.encode()).hexdigest()))
    return out


def prose(rng: random.Random, words: int) -> str:
    parts = ["river", "stone", "Light", "unter", "é", "12", "ing", "!", "\n", "  ", " ", " ", " ", "ß", "ment"]
    return "".join(rng.choice(parts) for _ in range(words))


@pytest.mark.parametrize("stretch", [40, 65_536])
def test_links_and_groups_follow_their_definition(spark, stretch):
    rng = random.Random(1)
    texts = ODD + [prose(rng, 60) for _ in range(30)] + ["one text many times"] * 50
    docs = spark.createDataFrame([(i or None, t, "b", "p") for i, t in enumerate(texts)], "doc_id bigint, text string, block string, pairs string")
    got = sorted(map(tuple, count_links(docs, block_bits=4, stretch=stretch).collect()), key=str)
    assert got == sorted(((i or None, *row) for i, row in enumerate(by_definition(texts))), key=str)
    assert count_links(docs.limit(0), stretch=stretch).count() == 0


def test_fragments_join_in_any_order():
    aligner = Aligner(*(open(model(n), "rb").read() for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")))
    rng = random.Random(2)
    for _ in range(40):
        text = prose(rng, 200)
        parts = [aligner.fragment(*s) for s in stretches(text, 25)]
        while len(parts) > 1:
            i = rng.randrange(len(parts) - 1)
            parts[i : i + 2] = [aligner.join(parts[i : i + 2])]
        groups, counts = aligner.finish(parts[0])
        whole, expected = aligner.align([text])[0]
        assert groups == whole and counts[:4] == expected[:4] and counts.pairs.tolist() == expected.pairs.tolist()
