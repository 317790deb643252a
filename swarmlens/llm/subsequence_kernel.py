"""The gap-weighted subsequence kernel of Lodhi et al. between sentences, and its Nyström approximation."""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from swarmlens.llm.batches import concat_ranges
from swarmlens.llm.sentences import BREAK, SPACE

_STARTS_AT_ONCE = 2**15


@dataclass(frozen=True)
class SubsequenceKernel:
    """String similarity based on shared subsequences of ``order`` characters, including spaces.

    An occurrence may skip up to ``max_gap`` characters between consecutive matched characters. Its weight is multiplied
    by ``decay`` per skipped letter and by ``space_decay`` per skipped space, following Cancedda et al. An insertion
    that would break a substring match therefore only downweights a subsequence match. Newlines cannot be skipped.
    """

    order: int = 6
    max_gap: int = 2
    decay: float = 0.6
    space_decay: float = 0.8

    def spectrum(self, text: str) -> dict[str, float]:
        """Return the L2-normalized subsequence weights of a short text.

        A text with fewer than ``order`` characters, such as a three-letter word, is treated as a single subsequence.
        """
        paths = [(character, pos, 1.0) for pos, character in enumerate(text)]
        for _ in range(min(self.order, len(text)) - 1):
            paths = [
                (
                    prefix + text[pos],
                    pos,
                    weight * math.prod(map(self.skip_weight, text[last_pos + 1 : pos])),
                )
                for prefix, last_pos, weight in paths
                for pos in range(
                    last_pos + 1, min(last_pos + self.max_gap + 2, len(text))
                )
            ]
        weights = Counter()
        for subsequence, _, weight in paths:
            weights[subsequence] += weight
        return {
            subsequence: weight / math.hypot(*weights.values())
            for subsequence, weight in weights.items()
        }

    def skip_weight(self, character: str) -> float:
        return {SPACE: self.space_decay, BREAK: 0.0}.get(ord(character), self.decay)


class Landmarks:
    """A few hundred short strings that span the Nyström feature space.

    Their subsequences are stored in one trie. A vectorized traversal from every position in a text finds all
    occurrences counted by the kernel, in time linear in the text length and nearly independent of the landmark count.
    """

    def __init__(self, kernel: SubsequenceKernel, texts: Sequence[str]):
        self._kernel = kernel
        self._count = len(texts)
        spectra = enumerate(map(kernel.spectrum, texts))
        entries = sorted(
            (*entry, landmark_id)
            for landmark_id, spectrum in spectra
            for entry in spectrum.items()
        )
        subsequence_counts = Counter(subsequence for subsequence, _, _ in entries)
        self._uses = np.array(list(subsequence_counts.values()), int)
        self._weights = np.array([weight for _, weight, _ in entries])
        self._owners = np.array([landmark_id for _, _, landmark_id in entries], int)

        # Symbol 0 is reserved for characters that do not occur in any landmark.
        alphabet = ["?", *sorted({chr(SPACE), chr(BREAK), *"".join(texts)})]
        self._symbols = np.zeros(ord(alphabet[-1]) + 2, np.intp)
        self._symbols[list(map(ord, alphabet[1:]))] = range(1, len(alphabet))
        self._skip_weights = np.array(list(map(kernel.skip_weight, alphabet)))

        # A node's id is the offset of its row in the transition table. Complete subsequences directly follow the root.
        prefixes = {
            subsequence[:length]
            for subsequence in subsequence_counts
            for length in range(1, len(subsequence))
        }
        paths = ["", *subsequence_counts, *sorted(prefixes - subsequence_counts.keys())]
        nodes = {path: row * len(alphabet) for row, path in enumerate(paths)}
        self._lengths = set(map(len, subsequence_counts))
        self._children = np.zeros(len(paths) * len(alphabet), np.int32)
        for path in paths[1:]:
            self._children[nodes[path[:-1]] + self._symbols[ord(path[-1])]] = nodes[
                path
            ]

    def similarities(self, codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute the kernel between the landmarks and the strings in ``codes`` ending at ``ends`` (inclusive)."""
        matrix = np.zeros((len(ends), self._count), np.float32)
        for positions, subsequence_ids, weights in self._occurrences(codes):
            self._add(
                matrix, np.searchsorted(ends, positions), subsequence_ids, weights
            )
        return matrix

    def expansion(
        self, codes: np.ndarray, ends: np.ndarray, coefficients: np.ndarray
    ) -> np.ndarray:
        """Compute :meth:`similarities` times ``coefficients``. An occurrence counts for the string in which it ends."""
        subsequence_scores = np.bincount(
            self._subsequences(), self._weights * coefficients[self._owners]
        )
        scores = np.zeros(len(ends))
        for positions, subsequence_ids, weights in self._occurrences(codes):
            np.add.at(
                scores,
                np.searchsorted(ends, positions),
                weights * subsequence_scores[subsequence_ids],
            )
        return scores

    def whitening(self) -> np.ndarray:
        """Return the inverse square root of the landmark kernel matrix, which maps similarities to features."""
        matrix = np.zeros((self._count, self._count))
        self._add(matrix, self._owners, self._subsequences(), self._weights)
        eigenvalues, eigenvectors = np.linalg.eigh(matrix)
        is_significant = eigenvalues > 1e-4
        return (
            eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
        ).astype(np.float32)

    def _subsequences(self) -> np.ndarray:
        return np.repeat(np.arange(len(self._uses)), self._uses)

    def _add(
        self,
        matrix: np.ndarray,
        rows: np.ndarray,
        subsequence_ids: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        """Accumulate each occurrence into its row, in the columns of the landmarks that contain its subsequence."""
        counts = self._uses[subsequence_ids]
        entry_indices = concat_ranges(
            (np.cumsum(self._uses) - self._uses)[subsequence_ids], counts
        )
        products = np.repeat(weights, counts) * self._weights[entry_indices]
        np.add.at(
            matrix, (np.repeat(rows, counts), self._owners[entry_indices]), products
        )

    def _occurrences(
        self, codes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the end positions, subsequence ids and weights of all occurrences, in batches.

        The text is scanned in overlapping windows, and each occurrence is assigned to the window in which it starts.
        """
        steps = range(1, self._kernel.max_gap + 2)
        overlap = (self._kernel.order - 1) * steps[-1]
        for offset in range(0, len(codes), _STARTS_AT_ONCE):
            window = np.pad(
                codes[offset : offset + _STARTS_AT_ONCE + overlap],
                (0, overlap),
                constant_values=BREAK,
            )
            symbols = self._symbols.take(window, mode="clip")
            positions = np.flatnonzero(self._children[symbols[:_STARTS_AT_ONCE]] > 0)
            nodes = self._children[symbols[positions]]
            weights = np.ones(len(positions))
            for length in range(2, self._kernel.order + 1):
                next_states = []
                for step in steps:
                    next_symbols = symbols[step:][positions]
                    children = self._children[nodes + next_symbols]
                    matched = np.flatnonzero(children > 0)
                    next_states.append(
                        (positions[matched] + step, children[matched], weights[matched])
                    )
                    weights = weights * self._skip_weights[next_symbols]
                positions, nodes, weights = map(np.concatenate, zip(*next_states))
                if length in self._lengths:
                    subsequence_ids = nodes // len(self._skip_weights) - 1
                    is_complete = subsequence_ids < len(self._uses)
                    yield offset + positions[is_complete], subsequence_ids[
                        is_complete
                    ], weights[is_complete]
