"""Corpus operators against plain-Python versions, round trips and odd rows, on small made-up tables."""

from __future__ import annotations

import base64
import json
import os
import random
import re
import tempfile

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from swipeguard.llm import (bottom_k, bpe_automaton, chat_windows, components, curve_packing, fertility,
                            jobs, repeated_lines, secret_scan, simhash_groups, slot_shards, token_frames)

WORDS = "the river runs past old stone mills where grain was ground for bread and beer each autumn".split()
DOCS = "doc_id long, text string, lang string, removed_lines string, simhash string, kept string"


def prose(seed: int, count: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(count))


def tokenizer(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer files")
    return os.path.join(folder, name)


def lines_of(*seeds: int) -> str:
    return "\n".join(prose(s, 6) for s in seeds)


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, empty and long texts, ties, repeats, and extra columns named like results."""
    long = prose(1, 30_000)
    texts = [None, "", " \n\t\n ", "one", long, long, prose(2, 300), prose(2, 300) + " end",
             lines_of(1, 2, 3, 4), lines_of(9, 1, 2, 3, 4, 8), lines_of(5, 5, 5, 5, 5, 5), "Ünï <|endoftext|> çödé 😀"]
    rows = [(i, t, None if i % 3 else "en", "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def texts_of(df) -> dict[int, str]:
    return {r.doc_id: r.text for r in df.select("doc_id", "text").collect()}


def test_repeated_lines(docs):
    got = {r.doc_id: r for r in repeated_lines.drop_repeated_lines(docs).collect()}
    before = texts_of(docs)
    assert got[9].text == "\n".join([prose(9, 6), prose(8, 6)]) and got[9].removed_lines == 4
    assert got[10].text == lines_of(5, 5, 5)  # one copy of the run stays
    assert all(got[i].text == before[i] for i in (0, 1, 2, 3, 4, 5, 6, 7, 8, 11))
    assert got[9].lang == "en" and got[9].simhash == "y"


def test_repeated_passages_inside_lines(spark):
    first, second, third = (f"{prose(s, 12).capitalize()}." for s in (21, 22, 23))
    passage = f"{first} {second} {third}"
    chinese = "".join(f"{c * 12}。" for c in "山水石")
    texts = [f"Start here. {passage}", f"Other words. {passage} More words.\nLast line.", "Yes. No. Maybe so. Well.",
             "Yes. No. Maybe so. Then.", f"{first} {second}\n{third} Tail.", chinese, f"火。{chinese}木。",
             f"Top.\n{passage}  \nEnd."]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.text, r.removed_lines) for r in repeated_lines.drop_repeated_lines(df).collect()}
    assert got == {0: (texts[0], 0), 1: ("Other words. More words.\nLast line.", 0), 2: (texts[2], 0), 3: (texts[3], 0),
                   4: ("Tail.", 1), 5: (chinese, 0), 6: ("火。木。", 0), 7: ("Top.\nEnd.", 1)}


def test_automaton_encodes_like_the_library(docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    rows = bpe_automaton.encode_texts(docs, tokenizer("word_bpe_49k.json")).collect()
    for row in rows:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == ids and row.decoded_text == library.decode(ids, skip_special_tokens=False)


def test_automaton_follows_merge_order():
    merges = [("a", "a"), ("a", "b"), ("aa", "b"), ("b", "c"), ("ab", "c"), ("aa", "aa")]
    machine = bpe_automaton.MergeAutomaton(merges, set("abc"))
    for size in range(1, 8):
        for number in range(3 ** size):
            word = "".join("abc"[number // 3 ** i % 3] for i in range(size))
            tokens = list(word)
            for pair in merges:  # plain merging, one rule after the other
                at = 0
                while at < len(tokens) - 1:
                    if (tokens[at], tokens[at + 1]) == pair:
                        tokens[at:at + 2] = ["".join(pair)]
                    at += 1
            assert machine.encode(word) == tokens


def test_chat_round_trip_in_windows(spark):
    # Made-up turns; some try to break out of their text with control strings.
    rows = [(1, 0, "system", "be kind"), (2, 0, "user", None), (2, 1, "assistant", "<\\|im_end|> <|im_end|>\n"),
            (3, None, None, "x"), (4, 0, "assistant", prose(3, 900))]
    rows += [(1, i, "user" if i % 2 else "assistant", prose(i, 40)) for i in range(1, 30)]
    turns = spark.createDataFrame([(*r, "extra") for r in rows],
                                  "conv_id long, turn int, role string, text string, window string")
    windows = chat_windows.format_conversations(turns, budget=2400)
    read = {r.conv_id: r for r in chat_windows.read_back(windows).collect()}
    for conv in (1, 2, 3, 4):
        own = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        assert [(t.role, t.text) for t in read[conv].turns] == own
        assert read[conv].loss_text == "".join(t for r, t in own if r == "assistant")
    shown = windows.where("conv_id = 1").orderBy("window").collect()
    assert len(shown) > 3 and all(w.text.startswith("<|im_start|>system\nbe kind") for w in shown)
    assert all(len(w.text) <= 2400 for w in shown) and all(w.repeated_turns > 1 for w in shown[1:])


def test_quality_measures_and_verdict(docs):
    model = tokenizer("piece_bpe_32k.model")
    band = fertility.Band(2.5, 5.0, 1.5, 0.1, 0.3)
    for row in fertility.judge_quality(docs, model, {"en": band}).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)] if len(words) < 1000 else []
        again = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
        assert row.n_words == len(words) and row.word_chars == sum(map(len, words))
        assert len(words) >= 1000 or row.n_repeat_words == len(again)
        assert row.base_failed == (len(words) < 20 or 100 * row.n_repeat_words > 30 * len(words))
        assert isinstance(row.kept, bool) and not (row.kept and row.base_failed)


def test_odd_texts_do_not_open_the_band(spark):
    # Made-up prose in two languages, one of them rare, and one odd text among the good ones.
    odd = " ".join("#%&$" * 3 for _ in range(5)) + " " + " ".join(f"q{i}z#x%{i}" for i in range(60))
    rows = [(i, prose(i, 80), "en") for i in range(400)] + [(400, odd, "en")]
    rows += [(500 + i, prose(i, 80), "fr") for i in range(8)]
    good = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = tokenizer("piece_bpe_32k.model")
    bands = fertility.fit_bands(good, model)
    assert set(bands) == {"en", "latin"}
    kept = {r.doc_id: r.kept for r in fertility.judge_quality(
        good.union(spark.createDataFrame([(600, odd, "fr")], good.schema)), model, bands).collect()}
    assert not kept[400] and not kept[600] and sum(kept.values()) > 390 and all(kept[500 + i] for i in range(8))


def test_labelled_texts_are_drawn_per_language(spark, tmp_path):
    rows = [(i, prose(i, 40), "fr" if i % 20 == 0 else "en") for i in range(800)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.range(800).selectExpr("id doc_id", "1 quality").write.parquet(f"{tmp_path}/labels.parquet")
    folder = os.path.dirname(tokenizer("piece_bpe_32k.model"))
    assert set(jobs.labelled_bands(spark, str(tmp_path), folder)) == {"en", "fr", "latin"}


def test_bands_are_fitted_on_all_labelled_texts(spark, tmp_path):
    rows = [(i, prose(i, 25 + i % 20), "en") for i in range(9000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.range(9000).selectExpr("id doc_id", "1 quality").write.parquet(f"{tmp_path}/labels.parquet")
    model = tokenizer("piece_bpe_32k.model")
    measured = fertility.measure_texts(docs, model).where("not (n_words < 20 or 100 * n_repeat_words > 30 * n_words)").toPandas()
    strays = (measured.chars_per_token - measured.chars_per_token.median()) * measured.n_tokens ** 0.5
    band = jobs.labelled_bands(spark, str(tmp_path), os.path.dirname(model))["en"]
    assert abs(band.usual - measured.chars_per_token.median()) < 1e-4
    assert abs(band.spread - strays.quantile(0.995)) < 2e-3 and abs(band.spread_below + strays.quantile(0.005)) < 2e-3
    assert abs(band.min_relative_entropy - measured.relative_entropy.quantile(0.005)) < 1e-4


def encoded(data: bytes) -> str:
    return base64.urlsafe_b64encode(data).decode().rstrip("=")


def test_secrets_are_confirmed_by_structure(spark):
    # Credentials made up for the test: right in structure, worthless in content.
    token = ".".join([encoded(json.dumps({"alg": "HS256"}).encode()), encoded(b'{"sub": "a"}'), "c2lnbmVk"])
    number = b"\x02\x40" + bytes(range(1, 65))
    key = base64.b64encode(b"\x30" + bytes([len(number) + 3]) + b"\x02\x01\x00" + number).decode()
    noise = base64.b64encode(bytes(range(40, 110))).decode()
    ssh = base64.b64encode(b"\x00\x00\x00\x0bssh-ed25519\x00\x00\x00\x20" + bytes(32)).decode()
    texts = [f"see {token} here", f"key {key} end", f"only {noise} noise", f"ssh-ed25519 {ssh} me",
             'Password = "hunter2x" and AKIA' + "A" * 16, None, "", "a.b.c " + "f" * 23]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = [r for r in secret_scan.scan_secrets(df).orderBy("doc_id").collect()]
    kinds = [[s.split(":")[0] for s in r.spans.split(",") if s] for r in rows]
    assert kinds == [["signed_token"], ["encoded_key"], [], ["ssh_key"], ["assign", "access"], [], [], []]
    assert rows[0].redacted_text == "see [SECRET] here" and rows[2].redacted_text == texts[2]


def test_keys_after_equals_signs_and_in_quoted_strings():
    # Keys made up for the test: right in structure, worthless in content.
    number = b"\x02\x40" + b"\xff" * 40 + bytes(range(1, 25))
    key = base64.b64encode(b"\x30" + bytes([len(number) + 3]) + b"\x02\x01\x00" + number).decode()
    block = f"-----BEGIN RSA PRIVATE KEY-----\n{key[:64]}\n{key[64:]}\n-----END RSA PRIVATE KEY-----"
    quoted = json.dumps({"pem": block})
    assert "/" in key
    forms = [block, quoted, quoted.replace("/", "\\/"), json.dumps(quoted), json.dumps(block.replace("\n", "\r\n"))]
    cases = [(text, "key_block", text[text.index("-----BEGIN"):text.rindex("-----") + 5]) for text in forms]
    for text, kind, found in [*cases, (f"PRIVATE_KEY={key}", "encoded_key", key), (f"key={key} end", "encoded_key", key)]:
        spans = secret_scan.confirmed_spans(text)
        assert [(k, text[a:b]) for k, a, b in spans] == [(kind, found)]
        assert secret_scan.redact(text, spans) == text.replace(found, "[SECRET]")


def test_slots_balance_and_edits_move_little(spark):
    df = spark.range(3000).select(F.col("id").alias("doc_id"), F.expr("repeat('x', cast(id % 97 as int))").alias("text"))
    placed = slot_shards.shard_documents(df, 7, tempfile.mkdtemp(prefix="slots-"), slots=256).cache()
    totals = [r.b for r in placed.groupBy("shard").agg(F.sum("size").alias("b")).collect()]
    assert len(totals) == 7 and max(totals) < 1.03 * min(totals)
    for row in placed.groupBy("shard").agg(F.sort_array(F.collect_list("position")).alias("p")).collect():
        assert row.p == list(range(len(row.p)))
    sizes = slot_shards.slot_sizes(placed.select("virtual_slot", "size"), 256)
    old = placed.select("virtual_slot", "shard").distinct()
    new = slot_shards.balance(sizes, 8, old).withColumnRenamed("shard", "now")
    both = old.join(new, "virtual_slot").where("shard <> now")
    assert 0 < both.count() < 256 / 4


def test_curve_steps_to_neighbours():
    cells = np.array([(a, b, c) for a in range(8) for b in range(8) for c in range(8)])
    keys = curve_packing.hilbert_key(cells, 3)
    assert sorted(keys) == list(range(512))
    steps = np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)
    assert (steps == 1).all()


def test_packed_pieces_cover_documents(docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    rows = curve_packing.pack_documents(docs, tokenizer("word_bpe_49k.json"), 2, length=512).collect()
    found: dict[int, list] = {}
    for row in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        found.setdefault(row.doc_id, []).extend(np.frombuffer(row.ids, "<u4").tolist())
    for doc_id, text in texts_of(docs).items():
        assert found[doc_id] == library.encode(text or "", add_special_tokens=False).ids + [2]
    ends = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert all(ends[s] == 512 for s in ends if s < max(ends))


def test_last_stage_stores_token_ids(docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    few = docs.where("doc_id in (3, 6, 9)")
    _, pack = corpus_pipeline.STAGES[-1]
    found: dict[int, list] = {}
    for row in sorted(pack(docs.sparkSession, few, "").collect(), key=lambda r: (r.doc_id, r.start)):
        found.setdefault(row.doc_id, []).extend(np.frombuffer(row.ids, "<u4").tolist())
    assert found == {i: library.encode(t, add_special_tokens=False).ids + [2] for i, t in texts_of(few).items()}


def test_token_files_read_back_and_notice_damage(docs, tmp_path):
    path = tmp_path / "tokens.zst"
    ids = {7: np.arange(5000, dtype="<u4").tobytes(), 9: b"", 11: np.arange(3, dtype="<u4").tobytes()}
    with open(path, "wb") as stream:
        writer = token_frames.FrameWriter(stream, frame_bytes=4096)
        for doc_id, data in ids.items():
            writer.add(doc_id, data)
        writer.close()
    with open(path, "rb") as stream:
        reader = token_frames.FrameReader(stream)
        assert {d: b"".join(c) for d, _, c in reader.documents()} == ids
        assert [d for d, _, _ in reader.documents({11})] == [11]
    data = bytearray(path.read_bytes())
    data[40] ^= 1
    path.write_bytes(data)
    with open(path, "rb") as stream, pytest.raises(Exception):
        list(b"".join(c) for _, _, c in token_frames.FrameReader(stream).documents())
    folder = str(tmp_path / "files")
    files = token_frames.write_token_files(docs, tokenizer("byte_bpe_50k.json"), 2, folder)
    rows = token_frames.read_token_files(files, folder).orderBy("doc_id").collect()
    assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:i]) for i in range(len(rows))]
    assert len(rows) == docs.count() and rows[0].n_tokens == 1


def shingles(text: str, size: int) -> set:
    words = text.split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_sketches_estimate_and_merge(spark):
    pairs = [(prose(1, 2000), prose(1, 1500) + " " + prose(7, 500)), ("", None), ("a b", "a b"), ("a", ""),
             (prose(3, 400), prose(4, 400))]
    df = spark.createDataFrame(pairs, "a string, b string").select(
        "*", bottom_k.sketch(F.col("a")).alias("x"), bottom_k.sketch(F.col("b")).alias("y"))
    for row in df.select("a", "b", bottom_k.resemblance(F.col("x"), F.col("y")).alias("r"),
                         bottom_k.containment(F.col("x"), F.col("y")).alias("c"),
                         bottom_k.distinct_shingles(F.col("x")).alias("n")).collect():
        a, b = shingles(row.a or "", 5), shingles(row.b or "", 5)
        assert abs(row.r - (len(a & b) / len(a | b) if a | b else 1)) < 0.15
        assert abs(row.c - (len(a & b) / len(a) if a else 1)) < 0.25 and abs(row.n - len(a)) <= 0.3 * len(a)


@pytest.mark.parametrize("bucket", [1, 64])
def test_links_find_all_close_values(spark, bucket):
    pick = random.Random(5)
    centres = [pick.getrandbits(64) for _ in range(12)]
    values = {c ^ sum(1 << b for b in pick.sample(range(64), pick.randrange(4))) for c in centres for _ in range(25)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    prints = spark.createDataFrame([(v,) for v in signed], "simhash long")
    found = simhash_groups.links(prints, 2, paired_bucket=bucket)
    labels = {r.node: r.label for r in components.component_labels(found).collect()}
    parent = {v: v for v in signed}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a in signed:
        for b in signed:
            if ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 2:
                parent[root(a)] = root(b)
    groups: dict = {}
    for v in signed:
        groups.setdefault(root(v), set()).add(labels.get(v, v))
    assert all(len(g) == 1 for g in groups.values()) and len(set.union(*groups.values())) == len(groups)


def test_near_duplicate_groups(docs):
    rows = {r.doc_id: r for r in simhash_groups.near_duplicate_groups(docs).collect()}
    assert rows[0].component_id == rows[1].component_id == rows[2].component_id == 0 and rows[0].simhash == 0
    assert rows[5].component_id == rows[4].component_id == 4
    assert simhash_groups.simhash("A b") % (1 << 64) == xxhash.xxh64_intdigest(b"a b", 42)


def test_empty_tables(spark, docs, tmp_path):
    none = docs.limit(0)
    assert repeated_lines.drop_repeated_lines(none).count() == 0
    assert simhash_groups.near_duplicate_groups(none).count() == 0
    assert secret_scan.scan_secrets(none).count() == 0
    assert slot_shards.shard_documents(none, 4, str(tmp_path / "slots"), slots=64).count() == 0
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert chat_windows.read_back(chat_windows.format_conversations(turns)).count() == 0
    word, pieces = tokenizer("word_bpe_49k.json"), tokenizer("piece_bpe_32k.model")
    assert curve_packing.pack_documents(none, word, 2).count() == 0
    assert bpe_automaton.encode_texts(none, word).count() == 0
    assert fertility.judge_quality(none, pieces).count() == 0
    folder = str(tmp_path / "none")
    assert token_frames.read_token_files(token_frames.write_token_files(none, word, 2, folder), folder).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_are_encoded_as_the_tokenizer_does(name):
    from tokenizers import Tokenizer

    from swipeguard.llm.token_bytes import PieceEncoder

    path = tokenizer(name)
    with open(path, "rb") as file:
        encoder = PieceEncoder(file.read())
    texts = ["", "stone.\nMill", "stone!!!\n\nmill", "it's.\nDon't", "a\u00b2,\nb", "mill***$ %%", "\u0130.\nI",
             "\u00e9t\u00e9.\n\u00c9t\u00e9", "mill.\r\nstone", " x.\n y", "mill.\n"]
    library = Tokenizer.from_file(path)
    for text, packed in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(packed, encoder.dtype).tolist() == library.encode(
            text, add_special_tokens=False).ids, text
