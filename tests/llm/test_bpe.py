import os
import random
import time

import numpy as np
import pytest
from tokenizers import Tokenizer

from spark_curate.llm.bpe import BytePairs, decode_tokens, encode_texts
from tests.llm.rows import documents, odd_texts


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_equal_the_tokenizers_library_and_decode_to_the_text(spark, vocabulary):
    texts = [*odd_texts(), "I'll say <|endoftext|> twice <|endoftext|>", "x" * 20_000, "  three   spaces  \n\n x "]
    encoded = encode_texts(documents(spark, texts), vocabulary)
    rows = {r["doc_id"]: r for r in decode_tokens(encoded, vocabulary).collect()}
    library = Tokenizer.from_file(vocabulary)
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(rows[i]["token_ids"], "<u4").tolist() == expected
        assert rows[i]["n_tokens"] == len(expected)
        assert rows[i]["decoded"] == (text or "")


def test_time_grows_with_the_length_of_a_word(vocabulary):
    with open(vocabulary, encoding="utf-8") as f:
        source = f.read()
    pairs, library = BytePairs(source), Tokenizer.from_file(vocabulary)
    rng = random.Random(3)
    word = "".join(rng.choice("etaoinshrdluzqx") for _ in range(200_000))
    assert pairs.encode_word(word[:5000]) == library.encode(word[:5000], add_special_tokens=False).ids
    seconds = []
    for n in (50_000, 200_000):
        start = time.process_time()
        pairs.encode_word(word[:n])
        seconds.append(time.process_time() - start)
    assert seconds[1] < 8 * seconds[0]


def test_empty_table(spark, vocabulary):
    assert encode_texts(documents(spark, []), vocabulary).count() == 0
