"""Small test corpora. All words, insults and credentials in these tests are synthetic."""

import re
from itertools import combinations
from random import Random
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import functions as F

from tests.support import make_df

_ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)
_SYLLABLES = "ba ke li mo nu pé ra si tö vu wa ye".split()

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "count counts end failed group ids item kept kind label length offset owner piece row score"
    " seed sequence_id start words"
).split()


def words(seed, num_words):
    """Generate synthetic words mixed with occasional stop words."""
    rng = Random(seed)
    return [
        (
            rng.choice(["the", "of", "and"])
            if rng.random() < 0.15
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(num_words)
    ]


def generate_text(seed, num_words):
    return " ".join(words(seed, num_words))


def replace_words(text, seed, num_edits):
    """Return `text` with `num_edits` randomly chosen words replaced."""
    rng, tokens = Random(seed), text.split(" ")
    for i in rng.sample(range(len(tokens)), num_edits):
        tokens[i] = f"edit{rng.randrange(3)}"
    return " ".join(tokens)


def documents(spark, texts, clashing=False):
    """Build a three-partition DataFrame from (id, text) rows or plain texts numbered from 0."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(texts)
    ]
    docs = make_df(
        spark, rows, doc_id="bigint", text="string", source="string"
    ).repartition(3)
    return (
        docs.withColumns({name: F.lit("own") for name in CONFLICTING_COLUMN_NAMES})
        if clashing
        else docs
    )


LONG_TEXT = generate_text("long", 120_000)
# Null and blank texts, a null ID, a duplicate row, an ID with two texts, and a very long text.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (None, "no id"),
    (-5, "twice 🙂"),
    (-5, "twice 🙂"),
    (6, "first version"),
    (6, "second version"),
    (2**62, LONG_TEXT),
]
# Expected text per ID after cross-document operators clean and deduplicate EDGE_CASE_ROWS.
EDGE_CASE_TEXTS = {
    1: "",
    2: "",
    3: " \t\r\n",
    -5: "twice 🙂",
    6: "second version",
    2**62: LONG_TEXT,
}


def split(text):
    """Tokenize on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def shingle_set(text, size):
    tokens = split(text)
    return {
        tuple(tokens[i : i + size])
        for i in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def similar_pairs(sets, threshold_pct):
    """Find key pairs with a Jaccard similarity of at least `threshold_pct`, by brute force."""
    return [
        (a, b)
        for a, b in combinations(sets, 2)
        if sets[a]
        and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    ]


def find_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots
