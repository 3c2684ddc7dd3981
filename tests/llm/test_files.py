"""Web archives and token-id files: what is written comes back exactly."""

from __future__ import annotations

import io
import os
import weakref
import zlib

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from dugout.llm import token_files, toxicity, warc
from dugout.sources.sinks import fresh_folder

LONG = "wörter und <tags> " * 20_000


def test_archives_keep_every_payload_and_refer_copies_to_the_largest_key(spark):
    pages = [(1, "http://a", "same"), (5, "http://b", "same"), (3, None, "same"), (2, "http://c", LONG), (4, "x y", None), (6, "z", "")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "'clash' as payload", "1 as key")
    manifest = warc.write_archives(df, fresh_folder(spark, "archives"))
    rows = {int(r.record_id.split(":")[-1]): r for r in warc.read_archives(manifest).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6]
    for key, _, html in pages:
        body = (html or "").encode()
        assert (rows[key].payload_bytes, rows[key].payload_digest) == (len(body), warc.payload_digest(body))
    assert {k: r.refers_to for k, r in rows.items()} == {
        1: "urn:page:5", 3: "urn:page:5", 5: None, 2: None, 4: "urn:page:6", 6: None
    }
    assert bytes(rows[2].payload) == LONG.encode() and rows[1].payload is None
    assert warc.write_archives(df.limit(0), fresh_folder(spark, "archives")).count() == 0


def test_small_payloads_and_repeated_rows_are_all_responses(spark):
    df = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (7, "u", "abcdef"), (7, "u", "abcdef")], "page_id long, url string, html string")
    read = warc.read_archives(warc.write_archives(df, fresh_folder(spark, "archives"), revisit_from_bytes=3))
    assert [r.record_type for r in read.collect()] == ["response"] * 4


def test_damaged_archives_are_refused():
    record = warc.encode_record("urn:page:1", "u", b"text", warc.payload_digest(b"text"), "1970-01-01T00:00:00Z")
    member = next(warc.members(io.BytesIO(record), "a"))
    assert warc.decode_record(member, "a")["payload"] == b"text"
    with pytest.raises(warc.ArchiveError, match="digest"):
        warc.decode_record(member.replace(b"text\r\n\r\n", b"tixt\r\n\r\n"), "a")
    with pytest.raises(warc.ArchiveError, match="bytes long"):
        warc.decode_record(member.replace(b"text\r\n\r\n", b"texts\r\n\r\n"), "a")
    with pytest.raises(warc.ArchiveError, match="cut short"):
        list(warc.members(io.BytesIO(record[:-5]), "a"))


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_any_range_of_ids_reads_back(plane_bits):
    ids = [np.arange(n, dtype="<u4") * 7919 % 50_000 for n in (5, 0, 3000, 1)]
    stream = io.BytesIO()
    writer = token_files.TokenFileWriter(stream, block_ids=1000, plane_bits=plane_bits)
    for number, part in enumerate(ids):
        writer.add(number, part)
    assert writer.close() == len(stream.getvalue())
    reader, whole = token_files.TokenFileReader(stream), np.concatenate(ids)
    for start, count in ((0, len(whole)), (999, 2), (5, 0), (2500, 506)):
        assert (reader.ids(start, count) == whole[start : start + count]).all()
    assert [(d, sum(map(len, pieces))) for d, pieces in reader.documents()] == [(0, 5), (1, 0), (2, 3000), (3, 1)]


def test_token_files_match_the_plain_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    texts = [(3, "It's Ünïcode, don't!\n\tTabs here 12,5€"), (1, None), (2, " "), (9, LONG), (4, "éa ΣΑΣ İ x\x1cy ..., '' 's")]
    df = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "7 as ids")
    manifest = token_files.write_token_files(df, fresh_folder(spark, "tokens"), path, block_ids=512)
    rows, start = sorted(token_files.read_documents(manifest).collect()), 0
    for (doc_id, text), row in zip(sorted(texts), rows, strict=True):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.write_token_files(df.limit(0), fresh_folder(spark, "tokens"), path).count() == 0


def test_words_encoded_apart_have_the_ids_of_the_whole_text():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as source:
        rules = source.read()
    by_word, whole = token_files.WordEncoder(rules), token_files.TextEncoder(rules)
    letters = [f"a{chr(code)}b {chr(code)}" for code in range(33, 0x250)]
    for text in ["", " ", "Élan ÀÖØÞ ß ÿ Ÿ İI ſ ÷ ×", "naïve, Ça! d'été l'S 's 12a", "éa É́", *letters]:
        assert by_word(text) == whole(text), text


def test_special_tokens_in_a_text_are_encoded_as_by_the_tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as source:
        rules = source.read()
    tokenizer, encode = Tokenizer.from_str(rules), token_files.encoder(rules)
    for text in ("hello <|endoftext|>", "<|startoftext|>Hello<|endoftext|>again, <|endoftext|>.", "a<|endoftext|"):
        assert np.frombuffer(encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_a_process_keeps_the_words_of_one_step_only():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as source:
        rules = source.read()
    encode = weakref.ref(token_files.encoder(rules))
    assert encode() is token_files.encoder(rules)
    model = toxicity.ToxicityModel(np.zeros((toxicity.SIGNS,) * 3))
    assert [s.tolist() for s in toxicity.score_texts(model, iter([pd.Series(["a text"])]))] == [[0.5]]
    assert encode() is None
