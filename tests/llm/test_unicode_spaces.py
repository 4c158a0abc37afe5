"""The automaton tokenizer treats white space beyond ASCII as the library does, whatever it saw before."""

import os
import random

import pytest


def test_texts_with_any_white_space():
    from tokenizers import Tokenizer

    from swipeguard.llm.bpe_automaton import AutomatonTokenizer

    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer files")
    path = os.path.join(folder, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    with open(path, "rb") as file:
        ours = AutomatonTokenizer(file.read())
    pick = random.Random(3)
    spaces = [" ", " ", "\n", "\t", "\u00a0", "\u3000", "\u2009", "\u2028", "\x85", "\x1c", "\u200b", "\ufeff"]
    for _ in range(4000):
        text = "".join("".join(pick.choice("abcdeX\u00e91.") for _ in range(pick.randrange(6)))
                       + "".join(pick.choice(spaces) for _ in range(pick.choice([0, 1, 1, 2])))
                       for _ in range(pick.randrange(9)))
        ids = library.encode(text, add_special_tokens=False).ids
        assert ours.encode(text) == ids, text
        assert ours.decode(ids) == library.decode(ids, skip_special_tokens=False)
