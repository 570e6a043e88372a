"""Token ids of texts from a byte-level BPE tokenizer file, with reuse of words met before.

Most of a tokenizer's time goes into merging the bytes of words it has merged before. Here each
batch of texts is cut into words, each distinct word is encoded once, and the ids are put together
again. Cuts are made only where the tokenizer's own split pattern always cuts, so the ids are
those of encoding each text whole.
"""

from __future__ import annotations

import functools
import os
import re
import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CUT = re.compile(r"(?<=\S)(?= \S)")
# Never part of a contraction such as 's, and never in one token with a letter before it.
_PUNCTUATION = '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'

_LETTERS = re.compile("(?: |)[A-Za-zÀ-ÖØ-öø-ɏ]+")
# How byte-level vocabularies spell the bytes of letters and the space: printable ones as themselves, others from Ā on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_LETTERS = {chr(byte): chr(0x100 + i) for i, byte in enumerate(b for b in range(256) if b not in _PRINTABLE)}


def tokenizer_file(path: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The text of a tokenizer file: `path`, or `name` in the folder that TOKENIZER_DIR names.

    It is read once where the job starts and travels to the tasks with their code (1.5 MB).
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


# Texts are encoded in runs of about this length, which bounds the memory for their words.
RUN_CHARACTERS = 2_000_000



class WordReuseEncoder:
    """Encodes texts and keeps the ids of up to `max_words` words."""

    def __init__(self, tokenizer_json: str, max_words: int = 350_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        # Strings such as <|endoftext|>, which the tokenizer finds before it splits a text.
        self._added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._known: dict[str, bytes] = {}
        self._max_words = max_words

    def _encode_new(self, pieces: list[str]) -> dict[str, bytes]:
        """The ids of distinct pieces. The split pattern keeps letters together, so those go straight to the merges."""
        letters = list(filter(_LETTERS.fullmatch, pieces))
        # All are respelled as one text, a line each.
        lines = "\n".join(letters).encode().decode("latin-1")
        for byte, letter in _BYTE_LETTERS.items():
            if byte != "\n":
                lines = lines.replace(byte, letter)
        merge = self._tokenizer.model.tokenize
        merged = ([token.id for token in merge(word)] for word in lines.split("\n") if word)
        fresh = {p: struct.pack(f"<{len(ids)}I", *ids) for p, ids in zip(letters, merged, strict=True)}
        others = [p for p in pieces if p not in fresh]
        encoded = self._tokenizer.encode_batch_fast(others, add_special_tokens=False)
        return fresh | {p: np.array(e.ids, "<u4").tobytes() for p, e in zip(others, encoded, strict=True)}

    def _look_up(self, pieces: list[str]) -> list[bytes]:
        known = self._known
        found = list(map(known.get, pieces))
        new = list({p for p, ids in zip(pieces, found, strict=True) if ids is None})
        if new:
            fresh = self._encode_new(new)
            if len(known) + len(new) <= self._max_words:
                known.update(fresh)
            found = [fresh[p] if ids is None else ids for p, ids in zip(pieces, found, strict=True)]
        return found

    def _words(self, pieces: list[str]) -> list[bytes]:
        """The ids of distinct pieces; punctuation after a word's last letter is looked up on its own."""
        words = [piece.rstrip(_PUNCTUATION) for piece in pieces]
        cut = [i for i, word in enumerate(words) if len(word) < len(pieces[i])]
        tails = []
        for i in cut:
            last = words[i][-1:]
            if last.isalpha() and last <= "ɏ":
                tails.append(pieces[i][len(words[i]) :])
            else:
                words[i] = pieces[i]
                tails.append("")
        ids = self._look_up(words)
        for i, tail in zip(cut, self._look_up(tails), strict=True):
            ids[i] += tail
        return ids

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one row, as unsigned 32-bit integers, and where each text's ids start (and the last end)."""
        runs, characters = [[]], 0
        for text in texts:
            if characters > RUN_CHARACTERS:
                runs.append([])
                characters = 0
            runs[-1].append(text)
            characters += len(text)
        ids, starts = zip(*map(self._encode_run, runs), strict=True)
        before = np.cumsum([0, *map(len, ids)])
        # The process lives on beside others that need the memory.
        pa.default_memory_pool().release_unused()
        return np.concatenate(ids), np.concatenate([[0], *(s[1:] + b for s, b in zip(starts, before, strict=False))])

    def _encode_run(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        firsts, rests, whole = [], [], []
        for i, text in enumerate(texts):
            if any(added in text for added in self._added):
                whole.append(i)
                text = ""
            # Single spaces and line ends between words, or anything else.
            if " ".join(text.split()) != text.replace("\n", " "):
                first, *rest = _CUT.split(text)
            else:
                first, space, rest = text.replace("\n", " \n").partition(" ")
                rest = space + rest
            firsts.append(first)
            rests.append(rest)
        even = pa.array([r if isinstance(r, str) else "" for r in rests], pa.large_string())
        cut = pc.split_pattern(even, " ")
        coded = cut.flatten().dictionary_encode()
        pieces = [p if p[:1] in ("", "\n") else " " + p for p in coded.dictionary.to_numpy(zero_copy_only=False).tolist()]
        starts = cut.offsets.to_numpy()
        index = coded.indices.to_numpy().astype(np.int64)
        # Each text's own first entry is the empty piece before its first space: its first word goes there.
        index[starts[:-1]] = len(pieces) + np.arange(len(texts))
        heads = self._words(firsts)
        for i, rest in enumerate(rests):
            if not isinstance(rest, str):
                heads[i] += b"".join(self._words(rest))
        for i in whole:
            heads[i] = np.array(self._tokenizer.encode(texts[i], add_special_tokens=False).ids, "<u4").tobytes()
        table = [*self._words(pieces), *heads]
        size = np.fromiter(map(len, table), np.int64, len(table)) // 4
        begin = np.cumsum(size) - size
        pool = np.frombuffer(b"".join(table), "<u4")
        lengths = size[index]
        ends = np.cumsum(lengths)
        take = np.repeat(begin[index] - (ends - lengths), lengths)
        take += np.arange(len(take))
        return pool[take], np.concatenate([[0], ends])[starts]


@functools.lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> WordReuseEncoder:
    """This process's encoder, kept from task to task."""
    return WordReuseEncoder(tokenizer_json)
