from base64 import b64decode
from random import Random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from musterroll.llm.count_tree import SPLIT_PATTERN, CountTree, PreTokenCounts
from musterroll.llm.queries import read_table
from musterroll.llm.steps import save_result
from musterroll.llm.token_counts import DEFAULT_RANKS, count_tokens, with_edits
from musterroll.llm.vocabularies import read_vocabulary
from tests.llm.corpus import run_corpus_sql, generate_random_text
from tests.support import to_multiset

EDIT_LOG_SCHEMA = "doc_id long, edit_no int, start int, length int, replacement string"

# Fragments that exercise lookahead and backtracking in the split pattern.
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    " ",
    "\x1c",
    "'",
    "l",
    "'ll",
    "s",
    "a b c d ",
    "7",
    ".",
    "é",
    "𠀀",
]
TEXT_STRATEGY = st.builds(
    lambda fragments, repeats: "".join(fragments) * repeats,
    st.lists(st.sampled_from(FRAGMENTS), max_size=25),
    st.sampled_from([1, 1, 3, 12]),
)


@pytest.fixture(scope="module")
def counts():
    return PreTokenCounts(read_vocabulary(None, DEFAULT_RANKS))


@pytest.fixture(scope="module")
def whole():
    """Return a reference token counter that encodes the full text with tiktoken."""
    lines = map(bytes.split, read_vocabulary(None, DEFAULT_RANKS).splitlines())
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    bpe = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(bpe.encode_ordinary(text))


@settings(max_examples=400, deadline=None, derandomize=True)
@given(text=TEXT_STRATEGY, data=st.data())
def test_incremental_count_matches_full_recount_after_each_edit(
    counts, whole, text, data
):
    tree = CountTree.build(text, counts)
    for _ in range(6):
        start = data.draw(st.integers(0, len(text)))
        end = data.draw(st.integers(start, len(text)))
        replacement = data.draw(TEXT_STRATEGY)
        text = text[:start] + replacement + text[end:]
        tree.replace(start, end, replacement, counts)
        tree = CountTree.from_bytes(text, tree.to_bytes())
        assert tree.n_tokens == whole(text)


def test_tree_deserialisation_rejects_mismatched_text(counts):
    with pytest.raises(ValueError, match="does not belong"):
        CountTree.from_bytes("longer text", CountTree.build("text", counts).to_bytes())


def test_corpus_token_counts_match_tiktoken(spark, sample, whole):
    texts = run_corpus_sql(sample, "SELECT doc_id, text FROM documents")
    result = count_tokens(read_table(spark, sample, "documents")).select(
        "doc_id", "n_tokens"
    )
    assert to_multiset(result) == to_multiset(
        (doc_id, whole(text)) for doc_id, text in texts
    )


def test_stored_trees_limit_reencoding_to_text_around_edits(docs_of, frame, whole):
    long_text = generate_random_text(Random(0), 100_000)
    stored_df = save_result(
        count_tokens(docs_of((1, long_text), (2, "as it was"))), "test"
    ).rows
    edit_log = frame(EDIT_LOG_SCHEMA, (1, 2, 300_003, 10, ""), (1, 1, 0, 0, "Hi "))

    edited_row, unchanged_row = sorted(
        count_tokens(with_edits(stored_df, edit_log)).collect()
    )

    edited_text = "Hi " + long_text[:300_000] + long_text[300_010:]
    assert edited_row.text == edited_text
    assert (edited_row.n_tokens_before, edited_row.n_tokens) == (
        whole(long_text),
        whole(edited_text),
    )
    assert 0 < edited_row.reencoded_chars < 600
    assert (
        unchanged_row.n_tokens,
        unchanged_row.n_edits,
        unchanged_row.reencoded_chars,
    ) == (3, 0, 0)


def test_handles_edge_case_rows(docs_of, frame, whole):
    docs = docs_of(
        (1, None), (2, ""), (3, "abc def"), (3, "abc def"), (None, "<|endoftext|>")
    )
    edit_log = frame(
        EDIT_LOG_SCHEMA,
        *[(2, 1, 50, None, "late"), (None, 1, 0, 9, ""), (9, 1, 0, 0, "nobody")],
        *[(3, 1, -2, 3, None), (3, 2, None, 1, "skipped"), (3, 3, 4, 99, "!")],
    )
    result = count_tokens(with_edits(docs, edit_log)).select(
        "doc_id", "text", "n_edits", "n_tokens"
    )
    expected = [
        (1, "", 0),
        (2, "late", 1),
        *[(3, "bc d!", 2)] * 2,
        (None, "<|endoftext|>", 0),
    ]
    assert to_multiset(result) == to_multiset((*row, whole(row[1])) for row in expected)
    assert count_tokens(docs_of()).isEmpty()
