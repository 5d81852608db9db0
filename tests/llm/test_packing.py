"""Exact round-trip tests for tokenization, the Hilbert curve and sequence packing."""

import json
import random
from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mizzle.llm import tokens
from mizzle.llm.hilbert import hilbert_keys
from mizzle.llm.packing import TOKEN_ID_DTYPE, assemble_sequences, pack_documents
from tests.llm.corpus import DOCS_SCHEMA, SYLLABLES, generate_text, table

TEXT_FRAGMENTS = [
    *"   \n\n\t\r\0\xa0 　\x85.'€é😀",
    "the",
    "'s",
    "12",
    "<|endoftext|>",
    *"<|,d",
]


@pytest.fixture(scope="module")
def vocabulary():
    return tokens.read_vocabulary(None)


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1, max_size=4
    )
)
def test_per_word_encoding_matches_reference_tokenizer(vocabulary, ids_of, texts):
    assert encode_texts(tokens.encoder_for(vocabulary), texts) == list(
        map(ids_of, texts)
    )


def test_cache_eviction_does_not_change_token_ids(vocabulary, ids_of, monkeypatch):
    monkeypatch.setattr(tokens, "MEMORY_BYTES", 1000)
    for text in [generate_text(random.Random(seed), 200) for seed in range(3)]:
        assert encode_texts(tokens.encoder_for(vocabulary), [text]) == [ids_of(text)]


def test_other_tokenizer_configs_fall_back_to_full_text_encoding(vocabulary, ids_of):
    lowercase_config = json.dumps(
        {**json.loads(vocabulary), "normalizer": {"type": "Lowercase"}}
    )
    assert encode_texts(tokens.encoder_for(lowercase_config), ["İ AM", ""]) == [
        ids_of("İ AM".lower()),
        [],
    ]


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 5), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packing_round_trips_documents_and_fills_sequences(spark, ids_of):
    rng = random.Random(4)
    languages = list(SYLLABLES) * 50
    rows = [
        (n, generate_text(rng, 60, language)) for n, language in enumerate(languages)
    ]
    rows += [
        (200, None),
        (201, ""),
        (202, generate_text(rng, 30_000)),
        (None, "a"),
        (None, "b"),
    ]
    rows += [rows[0], rows[0], (203, rows[0][1]), (1, "another text")]
    docs_df = table(
        spark, [(*row, 1, 2) for row in rows], f"{DOCS_SCHEMA}, ids int, position int"
    )
    packed_df = pack_documents(docs_df, sequence_length=500).cache()
    pieces = packed_df.orderBy("sequence_id", "offset").collect()

    token_stream = []
    tokens_by_doc = defaultdict(list)
    for piece in pieces:
        doc_tokens, ids = (
            tokens_by_doc[piece.doc_id, piece.copy],
            np.frombuffer(piece.ids, TOKEN_ID_DTYPE).tolist(),
        )
        assert (piece.sequence_id, piece.offset) == divmod(len(token_stream), 500)
        assert (piece.start, piece.length) == (len(doc_tokens), len(ids))
        assert 0 < piece.length <= 500 - piece.offset
        token_stream += ids
        doc_tokens += ids
    assert all(
        piece.doc_tokens == len(tokens_by_doc[piece.doc_id, piece.copy])
        for piece in pieces
    )
    actual = Counter((doc_id, *ids) for (doc_id, _), ids in tokens_by_doc.items())
    assert actual == Counter((doc_id, *ids_of(text), 1) for doc_id, text in rows)

    packed_languages = [
        languages[doc_id]
        for doc_id, copy in tokens_by_doc
        if doc_id in range(150) and not copy
    ]
    assert (
        np.mean(
            [previous == current for previous, current in pairwise(packed_languages)]
        )
        > 0.8
    )
    assert [copy for _, copy in tokens_by_doc] == sorted(
        copy for _, copy in tokens_by_doc
    )

    sequences = (
        assemble_sequences(packed_df, 500, pad_id=0).orderBy("sequence_id").collect()
    )
    assert sum((row.input_ids for row in sequences), []) == token_stream + [0] * (
        -len(token_stream) % 500
    )
    repacked_df = pack_documents(docs_df.repartition(3), sequence_length=500)
    assert repacked_df.orderBy("sequence_id", "offset").collect() == pieces


def test_empty_input_returns_no_sequences(spark):
    assert (
        assemble_sequences(pack_documents(table(spark, [], DOCS_SCHEMA))).collect()
        == []
    )
