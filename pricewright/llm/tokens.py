"""Token ids of whole texts, with the ids of each word remembered."""

from __future__ import annotations

import os
import sys
import types
from collections.abc import Iterator

import numpy as np

#: Words remembered per Python worker before its memory starts afresh, about 130 MB.
REMEMBERED_WORDS = 600_000
#: Characters of text that are split into words at once.
CHUNK = 1 << 20


class WordwiseEncoder:
    """Encode texts with a ``tokenizers`` file, about as fast as they split.

    The tokenizers' own rules never let a token cross the gap before a space
    that follows a word, so a text's ids are those of its space-separated
    words in a row.  Words recur, so each one is encoded once and its ids are
    looked up from then on.  Where a word tokenizer keeps white space
    (``spaced``), runs of white space can form tokens of their own; a text
    that has such a run beside a space is encoded as a whole instead.
    Strings of special tokens inside a text are ordinary text only if the
    tokenizer file says so.
    """

    def __init__(self, path: str, spaced: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # Every word comes once, so the tokenizer's own memory would only cost time.
        self.tokenizer.model._resize_cache(0)
        self.lead = " " if spaced else ""
        #: Tokens that begin with a space, written as U+0120, or else end a word.
        self.edges = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.edges[[i for token, i in self.tokenizer.get_vocab().items()
                    if (token[0] == "\u0120" if spaced else token.endswith("</w>"))]] = True
        self.ids: dict[str, bytes | None] = {}

    def _encoded(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> None:
        """Encode new words, most of them as one string that is cut between words."""
        if self.lead:
            plain = [w for w in words if w and not w[0].isspace() and not w[-1].isspace()]
        else:
            plain = [w for w in words if w.isalpha()]
        if plain:
            ids = np.frombuffer(self._encoded([self.lead + " ".join(plain)])[0], "<u4")
            (cuts,) = np.nonzero(self.edges[ids])
            if len(cuts) == len(plain):
                cuts = [*cuts, len(ids)] if self.lead else [0, *(cuts + 1)]
                data, cuts = ids.tobytes(), (4 * np.array(cuts)).tolist()
                self.ids.update(zip(plain, [data[a:b] for a, b in zip(cuts, cuts[1:])]))
        rest = [w for w in words if w not in self.ids]
        self.ids.update(zip(rest, self._encoded([self.lead + w for w in rest])))
        if self.lead:
            self.ids.update((w, None) for w in rest
                            if not w or w[0].isspace() or w[-1].isspace())

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Little-endian unsigned 32-bit ids of each text, in order."""
        group, size = [], 0
        for text in texts:
            group.append(text)
            size += len(text)
            if size >= CHUNK:
                yield from self._encode_group(group)
                group, size = [], 0
        yield from self._encode_group(group)

    def _encode_group(self, texts: list[str]) -> Iterator[bytes]:
        if len(self.ids) > REMEMBERED_WORDS:
            self.ids = {}
        if self.lead:
            split = [text.split(" ") for text in texts]
        else:
            split = [text.replace("\n", " ").split(" ") for text in texts]
        new = set().union(*split).difference(self.ids)
        if new:
            self._learn(new)
        known = self.ids.__getitem__
        if not self.lead:
            yield from (b"".join(map(known, words)) for words in split)
            return
        # No space stands before the first word of a text.
        first = self._encoded([words[0] for words in split])
        for text, words, begin in zip(texts, split, first):
            try:
                # A word whose spaces matter has no ids of its own.
                if self.ids[words[0]] is None:
                    raise TypeError
                yield begin + b"".join(map(known, words[1:]))
            except TypeError:
                yield from self._encoded([text])


def worker_encoder(path: str, spaced: bool) -> WordwiseEncoder:
    """This Python worker's encoder for a file, with the words of its earlier tasks.

    A worker serves many tasks, but the code that travels with a task is made
    anew each time; what lasts between tasks are the loaded modules.
    """
    kept = sys.modules.setdefault("pricewright_encoders", types.ModuleType("pricewright_encoders"))
    if path not in vars(kept):
        setattr(kept, path, WordwiseEncoder(path, spaced))
    return vars(kept)[path]
