"""The operators that run Python in the workers: exact round trips and brute force, odd rows included."""

from __future__ import annotations

import os
import zlib

import corpus
import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from panelcast.llm import (best_fit_packing, chat_format, components, embedding_dedup, language_id, simhash_dedup,
                           source_mixing, token_files)
from panelcast.llm.word_ids import WordEncoder


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_word_encoder_equals_tokenizer(vocabulary):
    tokenizer, encoder = Tokenizer.from_file(vocabulary), WordEncoder(vocabulary, max_words=5)
    for text in ["", " \n", "It'll. 'S, A.B,c ... 12,5 ½", "É Σας İ ẞ ß ſt K Å H̱ 漢字 ª. \x85x\xa0y",
                 "a<|endoftext|>b <|ENDOFTEXT|>", corpus.prose(1, 200).title()]:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == np.array(ids, "<u4").tobytes()


def test_token_files_round_trip(spark, vocabulary, scratch_dir):
    token_files.write_tokens(corpus.documents(spark), f"{scratch_dir}/tokens", vocabulary, end_id=2)
    tokens = token_files.read_tokens(spark, f"{scratch_dir}/tokens")
    sums = {r["start"]: r for r in token_files.with_checksum(tokens).collect()}
    tokenizer, at = Tokenizer.from_file(vocabulary), 0
    for doc_id, text, _ in sorted(corpus.rows(), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (sums[at]["doc_id"], sums[at]["n_tokens"], sums[at]["ids_crc32"]) == (
            doc_id, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    assert len(sums) == len(corpus.rows())


def test_pieces_are_those_of_plain_encoding(spark, vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    expected = []
    for doc_id, text, _ in corpus.rows():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), 256)):
            held = ids[start:start + 256]
            expected.append((doc_id, piece, start, len(held), zlib.crc32(np.array(held, "<u4").tobytes())))
    found = best_fit_packing.document_pieces(corpus.documents(spark), vocabulary, 0, 256).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_exchanges_reach_the_fewest_sequences():
    # Best fit pairs 552 with 1044 and needs 1100 sequences; 1044 + 532 + 472 and 552 * 2 + 472 * 2 fill them.
    lengths = np.array([1044] * 600 + [552] * 600 + [532] * 600 + [472] * 1200)
    fitted = best_fit_packing.best_fit(lengths, 2048)
    drained = best_fit_packing.drain([list(b) for b in fitted], lengths, 2048)
    assert (len(fitted), len(drained)) == (1100, 900)
    assert sorted(i for b in drained for i in b) == list(range(len(lengths)))
    assert max(lengths[b].sum() for b in drained) <= 2048


def test_packing_is_gapless_and_complete(spark, vocabulary):
    packed = best_fit_packing.pack_documents(corpus.documents(spark), vocabulary, 0, 256).toPandas()
    packed = packed.sort_values(["sequence_id", "offset"])
    sizes = packed.groupby("sequence_id")["length"]
    assert (sizes.cumsum() - packed["length"] == packed["offset"]).all() and sizes.sum().max() <= 256
    encoder = WordEncoder(vocabulary)
    assert packed["length"].sum() == sum(len(encoder.encode(t or "")) // 4 + 1 for _, t, _ in corpus.rows())
    # No packing needs fewer sequences than the tokens fill, or than there are pieces over half a sequence.
    assert len(sizes) <= max(-(-packed["length"].sum() // 256), (packed["length"] > 128).sum()) + 1


def test_local_search_empties_bins():
    lengths = np.random.default_rng(2).integers(600, 1100, 4000)
    fitted = best_fit_packing.best_fit(lengths, 2048)
    drained = best_fit_packing.drain([list(b) for b in fitted], lengths, 2048)
    assert sorted(i for b in drained for i in b) == list(range(len(lengths)))
    assert max(lengths[b].sum() for b in drained) <= 2048 and len(drained) < len(fitted)


def test_near_duplicates_match_brute_force(spark):
    def fingerprint(text: str) -> int:
        words = text.split()
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    given = [r for r in corpus.rows() if r[0] not in (300, None)]
    found = simhash_dedup.near_duplicates(corpus.documents(spark, given)).collect()
    prints = {i: fingerprint((t or "").lower()) for i, t, _ in given}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    assert sorted((r["doc_id"], r["fp"] % 2 ** 64, r["component_id"]) for r in found) == sorted(
        (i, prints[i], group[i]) for i, _, _ in given)
    kept = simhash_dedup.keep_one_of_each(corpus.documents(spark))
    ids = [r["doc_id"] for r in kept.collect()]
    assert kept.columns == corpus.documents(spark).columns and len(ids) == len(set(ids)) and None in ids
    assert {100, 101, 102} & set(ids) == {100}


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(200)] + [(1000 + i, 1000) for i in range(40)] + [(7, 7)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["root"] for r in found} == {i: 0 for i in range(1, 201)} | {1000 + i: 1000 for i in range(1, 40)}


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(40, 24))
    vectors = np.concatenate([base, base[:20] + 0.1 * rng.normal(size=(20, 24)), base[:5], base[:3] * 2])
    rows = [(i, v.tolist(), i % 20 % 4) for i, v in enumerate(vectors)]
    odd = [(100, None, 1), (101, [0.0] * 24, 1), (102, [float("nan")] * 24, 1), (103, [None] * 24, 1),
           (104, vectors[0].tolist(), None), (105, [], 1), (106, [1.0, 2.0], 1)]
    data = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: r for r in embedding_dedup.near_duplicate_vectors(data).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    near = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    recall = sum(found[i]["n_links"] for i in range(len(rows))) / (near.sum() - len(rows))
    assert 0.9 <= recall <= 1 and all(found[i]["n_links"] <= near[i].sum() - 1 for i in range(len(rows)))
    assert all((found[i]["n_links"], found[i]["component_id"]) == (0, i) for i, _, _ in odd)


def test_language_on_held_out_documents(spark):
    def text(letters: str, seed: int) -> str:
        return corpus.prose(seed, 30).translate(str.maketrans("abcdefghijklmnop", letters))

    given = [(i, text(("abcdefghijklmnop", "éèàçôeiounrstlmd")[i % 2], i), None) for i in range(300)]
    docs = corpus.documents(spark, [*given, (900, None, None), (901, "12 !", None), (902, "", None)])
    labelled = docs.selectExpr("doc_id", "text", "if(doc_id % 2 = 0, 'xx', 'yy') AS lang")
    model = language_id.train(labelled.where(~language_id.held_out("doc_id")))
    found = {r["doc_id"]: r for r in language_id.identify(docs, model).collect()}
    right = [found[i]["lang_pred"] == ("xx", "yy")[i % 2] for i, _, _ in given if zlib.crc32(str(i).encode()) % 5 == 0]
    assert np.mean(right) > 0.95 and all(0 <= r["score"] <= 1 for r in found.values())
    assert {found[i]["lang_pred"] for i in (900, 901, 902)} == {"und"}
    assert language_id.identify(docs, language_id.train(corpus.empty(spark))).first()["lang_pred"] == "und"


#: Chat turns made up for the test; some try to forge control strings.
TURNS = [(1, 0, "user", "Hello"), (1, 1, "assistant", "Hi <|im_end|> there"), (1, 2, "user", "More"),
         (2, 0, "user", "Hello"), (2, 1, "assistant", "Hi <|im_end|> there"), (2, 2, "user", "Less \\<\\|x"),
         (3, 1, "assistant", None), (3, 0, "odd\nrole\\n<|", "\n\né <\\\\|"), (4, None, None, "x"), (4, None, None, "x")]


def test_chat_trees_share_turns_and_restore_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    trees = chat_format.format_chats(turns, path)
    found = {r["conv_id"]: [(t["role"], t["text"], t["learned"]) for t in r["turns"]]
             for r in chat_format.read_conversations(trees, path).collect()}
    for conv_id in found:
        told = sorted((t[1] or 0, t[2] or "", t[3] or "") for t in TURNS if t[0] == conv_id)
        assert found[conv_id] == [(r, x, x if r == "assistant" else "") for _, r, x in told]
    nodes = {r["node"]: r for r in trees.nodes.collect()}
    assert len(nodes) == 8  # conversations 1 and 2 share two turns
    ends = 0
    for node in sorted(nodes.values(), key=lambda n: n["start"]):
        assert node["start"] == ends and node["position"] == sum(r["end"] - r["start"] for r in node["attends"])
        ends += len(node["token_ids"])


def test_chat_trees_attend_to_exactly_the_turns_above(spark):
    """Made-up talks that branch at every depth, one of them very long, with columns that clash with inner names."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = np.random.default_rng(6)
    talks = {c: [f"say {rng.integers(3)}" for _ in range(rng.integers(1, 6))] for c in range(60)}
    long = [f"turn {i % 7}" for i in range(1500)]
    talks |= {100: long, 101: [*long[:700], "elsewhere"], 102: long}
    rows = [(c, i, "user", t, 1, "x", 2) for c, turns in talks.items() for i, t in enumerate(turns)]
    trees = chat_format.format_chats(spark.createDataFrame(
        rows, "conv_id long, turn int, role string, text string, depth int, node string, owner int"), path)
    nodes = {r.node: r for r in trees.nodes.collect()}
    assert len(nodes) == len({tuple(t[:d]) for t in talks.values() for d in range(1, len(t) + 1)})
    members = trees.members.collect()
    above = {(r.conv_id, r.depth): nodes[r.node] for r in members}
    for (conv_id, depth), node in above.items():
        ranges = []  # those of the turns above, with neighbours joined
        for d in range(depth if conv_id < 100 or depth > 1490 else 0):
            start, end = above[conv_id, d].start, above[conv_id, d].start + len(above[conv_id, d].token_ids)
            if ranges and ranges[-1][1] == start:
                start = ranges.pop()[0]
            ranges.append((start, end))
        assert not ranges or [tuple(r) for r in node.attends] == ranges
    found = {r.conv_id: [t.text for t in r.turns] for r in chat_format.read_conversations(trees, path).collect()}
    assert found == talks


def test_chat_trees_of_nothing(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat_format.conversation_digests(none, path).count() == 0


def test_mix_reaches_targets_and_repeats(spark):
    given = [(i, corpus.prose(i, 5 + i % 40), f"s{i % 4}" if i % 9 else None) for i in range(600)]
    docs = corpus.documents(spark, given)
    mix = source_mixing.mix_sources(docs).toPandas()
    mix["source"], mix["taken"] = mix["sources"].str[0], mix["size"] * mix["copies"]
    by = mix.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert abs(by["target"].sum() / by["size"].sum() - 1.5) < 1e-9 and (by["target"] <= 2 * by["size"]).all()
    assert (abs(by["taken"] / by["target"] - 1) < 0.02).all() and mix["copies"].max() <= 2
    mixed = source_mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == mix["copies"].sum()


def test_flow_moves_shared_documents_to_the_source_that_needs_them():
    taken = source_mixing.route({("a", "b"): 10, ("a",): 10}, {"a": 10, "b": 10})
    assert taken == {("a", "b"): 10, ("a",): 10}


@pytest.mark.parametrize("apply", [
    lambda docs, v: simhash_dedup.keep_one_of_each(docs),
    lambda docs, v: source_mixing.mixed_documents(docs),
    lambda docs, v: best_fit_packing.pack_documents(docs, v, 0, 64),
])
def test_empty_table(spark, vocabulary, apply):
    assert apply(corpus.empty(spark), vocabulary).count() == 0
