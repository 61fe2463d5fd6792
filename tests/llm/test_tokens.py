"""Token files and packed sequences against the tokenizer on whole texts."""

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from munistat.llm.packing import BITS, DIMENSIONS, hilbert_places, pack
from munistat.llm.token_files import EliasFano, read_token_files, write_token_files
from munistat.llm.tokens import default_tokenizer, text_encoder

from .made_up import empty_table, odd_table, prose, table


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.one_of(st.sampled_from(" \n\t\r.,'’-_aAé1½日  　\x1c\x85"), st.characters(codec="utf-8")), max_size=40))
def test_pieces_give_the_ids_of_the_whole_text(ids_of, text):
    assert text_encoder(default_tokenizer()).encode(text).tolist() == ids_of(text)


@given(st.lists(st.integers(0, 10**6), max_size=300).map(sorted))
def test_boundaries_are_selected_without_decoding(values):
    code = EliasFano.encode(np.array(values, np.int64))
    assert code.decode().tolist() == values
    assert [code.select(i) for i in range(len(values))] == values


def test_boundaries_take_few_bits():
    ends = np.cumsum(np.random.default_rng(0).integers(1, 2000, 50_000))
    assert len(EliasFano.encode(ends).tobytes()) * 8 / len(ends) < 13


def many_texts(spark):
    rng = random.Random(3)
    return table(spark, [prose(rng, rng.randrange(300)) for _ in range(300)], first=100).union(odd_table(spark))


def test_files_hold_every_document_in_order(spark, tmp_path, ids_of):
    df = many_texts(spark)
    shards = write_token_files(df, str(tmp_path / "tokens"), default_tokenizer(), 2)
    found = sorted(read_token_files(spark, shards).collect(), key=lambda r: r.start)
    rows = sorted(df.select("doc_id", "text").collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text is not None, (r.text or "").encode()))
    assert [r.doc_id for r in found] == [r.doc_id for r in rows]
    at = 0
    for got, row in zip(found, rows, strict=True):
        ids = [*ids_of(row.text), 2]
        assert (got.start, got.n_tokens, np.frombuffer(got.ids, "<u4").tolist()) == (at, len(ids), ids)
        at += len(ids)


def test_no_files_for_an_empty_table(spark, tmp_path):
    shards = write_token_files(empty_table(spark), str(tmp_path / "tokens"), default_tokenizer(), 2)
    assert shards.count() == 0 and read_token_files(spark, shards).count() == 0


def test_every_id_is_packed_once(spark, ids_of):
    df = many_texts(spark)
    pieces = pack(df, default_tokenizer(), 512, 1).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0
        sequences[p.sequence_id].append((p.offset, p.length))
        documents[p.doc_id].append(p)
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [0, *np.cumsum([n for _, n in parts])[:-1]] and sum(parts[-1]) <= 512
    assert sum(sum(max(parts)) < 512 for parts in sequences.values()) <= 8
    for row in df.where("doc_id > 99").select("doc_id", "text").collect():
        parts = sorted(documents[row.doc_id], key=lambda p: p.start)
        ids = [*ids_of(row.text), 1]
        assert np.frombuffer(b"".join(p.ids for p in parts), "<u4").tolist() == ids
        assert {p.doc_tokens for p in parts} == {len(ids)}
    assert sum(p.length for p in pieces) == sum(len(ids_of(r.text)) + 1 for r in df.select("text").collect())
    assert pack(empty_table(spark), default_tokenizer()).count() == 0


def test_neighbours_on_the_curve_are_neighbours_in_space():
    # All points of a corner cube with sides of 8, whose places are consecutive.
    points = np.stack(np.meshgrid(*[np.arange(8)] * DIMENSIONS)).reshape(DIMENSIONS, -1)
    places = hilbert_places(points)
    assert sorted(places) == list(range(8**DIMENSIONS)) and BITS > 3
    assert (np.abs(np.diff(points[:, np.argsort(places)], axis=1)).sum(0) == 1).all()
