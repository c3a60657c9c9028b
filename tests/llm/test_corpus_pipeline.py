"""The stages from documents to training sequences, on small rows made up for the test."""

import numpy as np
from tokenizers import Tokenizer, models, pre_tokenizers

import corpus_pipeline
from fleetpulse.llm import packing


def test_result_holds_the_tokens(spark, tmp_path, monkeypatch):
    # A byte-level vocabulary without merges: one token for each byte.
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    tokenizer = Tokenizer(models.BPE({c: k for k, c in enumerate(alphabet)}, []))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(str(tmp_path / "byte_bpe_50k.json"))
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    texts = ["one two", "many words " * 400]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sequences = packing.sequences(corpus_pipeline.pack_sequences(spark, docs, ""))
    ids = np.frombuffer(b"".join(r.ids for r in sequences.collect()), "<u4")
    assert sorted(ids) == sorted([0, 0, *(i for t in texts for i in tokenizer.encode(t).ids)])
