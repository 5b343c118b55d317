"""Single-pass Viterbi segmentation using an Aho-Corasick automaton over the vocabulary."""

from __future__ import annotations

import math
from collections import deque
from itertools import pairwise

from acopio.llm.piece_model import NORMAL, PieceModel

_NO_PIECE = -1
# SentencePiece scores an unknown character as the minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0
_PAIR_CACHE_SIZE = 2**19


class PieceAutomaton:
    """Finds the best segmentation of a word into pieces.

    For a unigram model, this is the highest-scoring path. BPE scores only define merge priority, so
    for BPE all pieces get the same score, and a transition is allowed only if applying the merges
    to the two pieces' text reproduces that pair. Exactly one path qualifies: the BPE segmentation.
    """

    def __init__(self, model: PieceModel):
        normal_ids = model.ids_of_kind(NORMAL)
        self._pieces = model.pieces
        self._is_bpe = model.is_bpe
        self._unknown = model.unknown_id
        self._byte_ids = model.byte_ids()
        self._merge_scores = {
            piece: model.scores[id_] for piece, id_ in normal_ids.items()
        }
        self._lengths = [len(piece) for piece in model.pieces]
        self._scores = [0.0] * len(model.pieces) if model.is_bpe else list(model.scores)
        self._unknown_score = (
            min(self._scores[id_] for id_ in normal_ids.values()) - _UNKNOWN_PENALTY
        )
        self._allowed: dict[int, bool] = {}
        self._build_trie(normal_ids)
        self._link_suffixes()

    def _build_trie(self, piece_to_id: dict[str, int]) -> None:
        self._children: list[dict[str, int]] = [{}]
        self._longest_output = [_NO_PIECE]
        for piece, id_ in piece_to_id.items():
            state = 0
            for character in piece:
                state = self._children[state].setdefault(character, len(self._children))
                if state == len(self._children):
                    self._children.append({})
                    self._longest_output.append(_NO_PIECE)
            self._longest_output[state] = id_

    def _link_suffixes(self) -> None:
        """Build each state's failure link, and link each piece to its longest proper suffix."""
        self._failure = [0] * len(self._children)
        self._next_output = [_NO_PIECE] * len(self._pieces)
        queue = deque(self._children[0].values())
        while queue:
            state = queue.popleft()
            suffix_output = self._longest_output[self._failure[state]]
            if self._longest_output[state] == _NO_PIECE:
                self._longest_output[state] = suffix_output
            else:
                self._next_output[self._longest_output[state]] = suffix_output
            for character, child in self._children[state].items():
                suffix = self._failure[state]
                while suffix and character not in self._children[suffix]:
                    suffix = self._failure[suffix]
                self._failure[child] = self._children[suffix].get(character, 0)
                queue.append(child)

    def encode(self, word: str) -> list[int]:
        """Encode a normalised word as piece ids."""
        children, failure = self._children, self._failure
        longest_output = self._longest_output
        next_output = self._next_output
        scores, lengths = self._scores, self._lengths
        path_scores = [0.0]
        backpointers = [self._unknown]
        state = 0
        for end, character in enumerate(word, 1):
            while state and character not in children[state]:
                state = failure[state]
            state = children[state].get(character, 0)
            best_score, best_id = -math.inf, self._unknown
            piece_id = longest_output[state]
            while piece_id != _NO_PIECE:
                start = end - lengths[piece_id]
                score = path_scores[start] + scores[piece_id]
                if score > best_score and self._may_follow(
                    backpointers[start], piece_id
                ):
                    best_score, best_id = score, piece_id
                piece_id = next_output[piece_id]
            if (
                character not in self._merge_scores
                and path_scores[-1] + self._unknown_score > best_score
            ):
                best_score = path_scores[-1] + self._unknown_score
                best_id = self._unknown
            path_scores.append(best_score)
            backpointers.append(best_id)
        return self._trace_back(word, backpointers)

    def _trace_back(self, word: str, backpointers: list[int]) -> list[int]:
        """Recover the best path. Unknown characters use byte fallback, or else one id per run."""
        ids, end = [], len(word)
        while end:
            piece_id = backpointers[end]
            if piece_id != self._unknown:
                ids.append(piece_id)
                end -= self._lengths[piece_id]
                continue
            end -= 1
            if self._byte_ids:
                ids += [self._byte_ids[byte] for byte in reversed(word[end].encode())]
            elif ids[-1:] != [piece_id]:
                ids.append(piece_id)
        return ids[::-1]

    def _may_follow(self, previous_id: int, piece_id: int) -> bool:
        if not self._is_bpe:
            return True
        cache_key = previous_id << 32 | piece_id
        allowed = self._allowed.get(cache_key)
        if allowed is None:
            if len(self._allowed) >= _PAIR_CACHE_SIZE:
                self._allowed.clear()
            parts = [
                self._pieces[id_]
                for id_ in (previous_id, piece_id)
                if id_ != self._unknown
            ]
            allowed = self._allowed[cache_key] = self._merged("".join(parts)) == parts
        return allowed

    def _merged(self, text: str) -> list[str]:
        """Apply BPE merges until none remain, highest score first and leftmost on ties."""
        parts = list(text)
        while len(parts) > 1:
            scores = [
                self._merge_scores.get(a + b, -math.inf) for a, b in pairwise(parts)
            ]
            best_score = max(scores)
            if best_score == -math.inf:
                break
            index = scores.index(best_score)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts
