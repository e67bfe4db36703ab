import os
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmill.llm.reports import TOKENIZER_FILE, token_counts
from starmill.llm.tokens import BytePairEncoding, PreTokenizer, count_tokens
from tests.llm.support import (
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
    collect_row_counts,
    read_sample_rows,
)

EDGE_CASE_FRAGMENTS = [
    *"'srtevmld aS1.\n\t \u0085\x1c　é漢٣\U00011db0",
    "  ",
    "'ll",
    "aaaa",
    "<|endoftext|>",
    "<|end",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library_count(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def count(path):
    encoding = BytePairEncoding(path)
    pre_tokenizer = PreTokenizer()
    return lambda texts: encoding.count(
        [text.encode() for text in texts], pre_tokenizer
    ).tolist()


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join)
        | st.text(),
        min_size=1,
        max_size=8,
    )
)
def test_batch_counts_match_tokenizers_library(count, library_count, texts):
    assert count(texts) == [library_count(text) for text in texts]


def test_very_long_pre_tokens(count, library_count):
    texts = [
        "a" * 100_001,
        " " * 5000 + "x",
        "=-" * 9999,
        generate_text(1, 5000).replace(" ", ""),
    ]
    assert count(texts) == [library_count(text) for text in texts]


def test_text_spanning_multiple_chunks(count, library_count):
    text = "it's  \n 12 déjà-vu " * 60_000
    assert count([text]) == [library_count(text)]


def test_count_tokens_handles_edge_case_rows(spark, path, library_count):
    expected = [
        (doc_id, len((text or "").encode()), library_count(text))
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert collect_row_counts(
        count_tokens(create_corpus_df(spark, make_edge_case_rows()), path)
    ) == Counter(expected)


def test_report_on_sample_documents(spark, sample, library_count):
    expected_counts = [
        (doc_id, library_count(text)) for doc_id, text, *_ in read_sample_rows(sample)
    ]
    actual = collect_row_counts(
        token_counts(spark, sample), "doc_id", "n_tokens", "over_limit"
    )
    assert actual == Counter(
        (doc_id, n_tokens, n_tokens > 1024) for doc_id, n_tokens in expected_counts
    )


def test_rejects_non_byte_level_tokenizer(path):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairEncoding(os.path.join(os.path.dirname(path), "word_bpe_49k.json"))
