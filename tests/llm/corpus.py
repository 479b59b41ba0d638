"""Small test corpora and reference implementations of the operators. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
import zlib
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import cache
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from chartreach.llm.tokens import resolve_vocabulary_path
from chartreach.sources.tables import small_table

SYLLABLES = {
    "aa": "th er on an re he in ed nd ha at en es ing".split(),
    "bb": "sch ung ein ge ver keit lich ä ü ß en er tz".split(),
    "cc": "eau ou é è ment que ai oi ç eux en le tre".split(),
    "dd": "ко ни ра ст ов ен да ль ть при ка ло".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "123 456 !!!",
    "\0 nul\x1cand\x85other\xa0spaces\u2003 \u3000 here ",
    "It's  they'RE 'll a.b,c!\n\n\n  indented\r\nline_end ",
    "ΟΔΟΣ Σ İstanbul ǅ e\u0301 \u0301 🌙🌙 中文没有空格",
    "<|endoftext|> <s> </s> <unk> <0x41>",
    "x" * 3000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row size shard slot uri position kept score verdict prediction sketch version component bucket group node "
    "count length start offset ids quality good partition rank query_id routes _metadata"
).split()

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_words(rng: random.Random, num_words: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 2, 3, 1], k=num_words)
    return "".join(
        word + sep
        for word, sep in zip(generate_words(rng, num_words, lang), separators)
    ).strip()


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a documents DataFrame with extra columns whose names collide with the operators' internal columns."""
    return (
        small_table(spark, rows, schema)
        .coalesce(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))
    )


def generate_edge_case_documents(
    seed: int = 0, long_words: int = 30_000
) -> list[tuple[int, str | None]]:
    """Generate documents with unique, unsorted IDs: edge cases, duplicates, one very long text and ordinary texts."""
    rng = random.Random(seed)
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(rng, 30)] * 3,
        generate_text(rng, long_words),
        *(generate_text(rng, 7 * i) for i in range(40)),
    ]
    return list(zip(rng.sample(range(-50, 2**40, 2**33 + 1), len(texts)), texts))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def rule_counts(text: str | None) -> tuple[int, int, int, int, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def get_shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    words = split_words((text or "").translate(_LOWER_ASCII))
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force_near_duplicates(
    texts: Mapping[int, str | None], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    """Compute the expected near-duplicate groups from the Jaccard similarity of all document pairs."""
    shingles = {
        doc_id: get_shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    groups = {doc_id: {doc_id} for doc_id in texts}
    for (id_a, a), (id_b, b) in combinations(shingles.items(), 2):
        if (
            a
            and 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b))
            and id_a not in groups[id_b]
        ):
            if 100 * (intersection_size := len(a & b)) >= threshold_pct * (
                len(a) + len(b) - intersection_size
            ):
                merged = groups[id_a] | groups[id_b]
                groups |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingles[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


@cache
def _tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def get_reference_token_ids(name: str, text: str | None) -> list[int]:
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


def checksum(ids: Sequence[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())
