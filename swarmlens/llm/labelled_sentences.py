"""Build training sentences and landmarks for the toxicity model from a sample of labelled texts."""

import heapq
from collections import Counter, defaultdict
from collections.abc import Sequence
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from swarmlens.llm.batches import TokenizedTexts, release_memory
from swarmlens.llm.cue_words import select_cue_words, top_k_indices
from swarmlens.llm.sentences import Sentences

# Probability of each obfuscation: spacing out the letters, inserting one character, or inserting two.
_OBFUSCATION_SHARES = (0.08, 0.27, 0.65)
_CONTEXT_CHARS = 80
# Decay factor applied to a word's attribution score each time a landmark is selected from it.
_BLAME_LEFT = 0.3


class LabelledSentences:
    """Weak sentence labels derived from document labels.

    All sentences of a non-toxic text are negatives. Sentences of a toxic text are positives if they contain a cue word.

    ``insult_fragments`` holds the ``max_ngrams`` cue word n-grams with the highest document frequency, which must be at
    least ``min_doc_freq`` if any n-gram reaches it. Each has ``ngram_size`` or ``ngram_size + 1`` characters, including
    the spaces around the word.
    """

    def __init__(
        self,
        sentences: Sentences,
        is_toxic: np.ndarray,
        ngram_size: int,
        span: int,
        max_ngrams: int,
        min_doc_freq: int,
    ):
        self._sentences = sentences
        self._order = ngram_size
        self._span = span
        self._random = np.random.default_rng(0)
        text_ids = sentences.owners.astype(np.int32)[sentences.sentence_ids]
        self._is_harmless = ~is_toxic[text_ids]
        tokens = pc.ascii_split_whitespace(
            pa.array([sentences.text().strip()])
        ).flatten()[: len(text_ids)]
        tokens = tokens.dictionary_encode()
        words = TokenizedTexts(
            tokens.dictionary, tokens.indices.to_numpy(), text_ids, len(is_toxic)
        )
        release_memory()
        cue_ids, top_cue_ids = select_cue_words(words, is_toxic)
        release_memory()

        # Deduplicate cue occurrences so that repetitive text and near duplicates can't get a word labelled an insult.
        # Count each cue once per text, and once across texts that have the same word ``span`` positions later.
        positions = np.flatnonzero(np.isin(words.ids, cue_ids) & ~self._is_harmless)
        for dedup_key in (text_ids, np.roll(words.ids, -span)):
            positions = positions[
                np.unique(
                    [dedup_key[positions], words.ids[positions]],
                    return_index=True,
                    axis=1,
                )[1]
            ]
        cue_tokens = words.vocabulary.take(words.ids[positions]).to_pylist()
        doc_freqs = Counter(
            ngram for cue in cue_tokens for ngram in self._fragments_of(cue)
        )
        min_count = min(min_doc_freq, max(doc_freqs.values(), default=0))
        selected = [ngram for ngram, _ in doc_freqs.most_common(max_ngrams)]
        for top_cue in words.vocabulary.take(top_cue_ids).to_pylist():
            selected += heapq.nlargest(
                ngram_size, self._fragments_of(top_cue), doc_freqs.get
            )
        self.insult_fragments = [
            ngram for ngram in dict.fromkeys(selected) if doc_freqs[ngram] >= min_count
        ]

        cue_ngrams = set(self.insult_fragments)
        self._uses = positions[
            np.array(
                [
                    not cue_ngrams.isdisjoint(self._fragments_of(cue))
                    for cue in cue_tokens
                ],
                bool,
            )
        ]
        # Exclude cues whose n-grams all occur in non-toxic text: once obfuscated, they'd be indistinguishable from it.
        non_toxic_text = sentences.text_of(~is_toxic[sentences.owners])
        toxic_only_ngrams = {
            ngram for ngram in cue_ngrams if ngram not in non_toxic_text
        }
        self._unmistakable = {
            cue: count
            for cue, count in Counter(cue_tokens).items()
            if count >= min_count
            and not toxic_only_ngrams.isdisjoint(self._fragments_of(cue))
        }

    def draw(self, count: int) -> tuple[list[str], list[str]]:
        """Sample up to ``count`` toxic sentences and up to ``count`` non-toxic sentences."""
        toxic, non_toxic = map(
            self._random.permutation, (self._uses, np.flatnonzero(self._is_harmless))
        )
        return self._sentences.around(
            toxic[:count], self._span
        ), self._sentences.around(non_toxic[:count], self._span)

    def disguised(self, non_toxic: Sequence[str], count: int) -> list[str]:
        """Generate sentences ending in an obfuscated insult: spaced out, or with spaces, letters or digits inserted.

        Cues are weighted by squared document frequency, since a rare cue may be absent from non-toxic text by chance.
        """
        if not self._unmistakable or not non_toxic:
            return []
        cues = list(self._unmistakable)
        weights = np.square(list(self._unmistakable.values()))
        cue_indices = self._random.choice(len(cues), count, p=weights / weights.sum())
        contexts = (
            non_toxic[index][-_CONTEXT_CHARS:]
            for index in self._random.integers(len(non_toxic), size=count)
        )
        return [
            f"{context} {self._disguise(cues[cue_index])}"
            for context, cue_index in zip(contexts, cue_indices)
        ]

    def blame(self, contributions: np.ndarray, margins: np.ndarray) -> np.ndarray:
        """Compute attribution scores for non-toxic words: margin ``contributions`` times the sentence's hinge loss."""
        return (
            np.maximum(margins + 1, 0)[self._sentences.sentence_ids]
            * contributions
            * self._is_harmless
        )

    def suspects(self, scores: np.ndarray, count: int) -> list[str]:
        """Return hard negatives: the sentences around the ``count`` words with the highest attribution scores."""
        return self._sentences.around(top_k_indices(scores, count), self._span)

    def misleading_fragments(
        self, scores: np.ndarray, n_words: int, existing: Sequence[str], count: int
    ) -> list[str]:
        """Greedily select up to ``count`` new n-grams ending in the top ``n_words`` words to cover the most attribution.

        An n-gram that crosses a word boundary must occur at least twice, to avoid overfitting to a single example.
        """
        positions = defaultdict(list)
        ends = self._sentences.word_ends
        for index in top_k_indices(scores, n_words):
            start = max(ends[index - 1] + 2 - self._order, 0) if index else 0
            for ngram in _distinct_char_ngrams(
                self._sentences.text(start, ends[index] + 1).rpartition("\n")[2],
                self._order,
            ):
                positions[ngram].append(index)
        scores, selected = scores.copy(), []
        candidates = (
            ngram
            for ngram in positions.keys() - set(existing)
            if len(positions[ngram]) > (" " in ngram.strip())
        )
        heap = sorted((-scores[positions[ngram]].sum(), ngram) for ngram in candidates)
        while heap and len(selected) < count:
            cached_priority, ngram = heapq.heappop(heap)
            if (priority := -scores[positions[ngram]].sum()) > cached_priority:
                heapq.heappush(heap, (priority, ngram))
            else:
                selected.append(ngram)
                scores[positions[ngram]] *= _BLAME_LEFT
        return selected

    def _fragments_of(self, cue: str) -> list[str]:
        padded = f" {cue} "
        return [
            *_distinct_char_ngrams(padded, self._order),
            *_distinct_char_ngrams(padded, self._order + 1),
        ] or [padded]

    def _disguise(self, word: str) -> str:
        n_insertions = self._random.choice(
            len(_OBFUSCATION_SHARES), p=_OBFUSCATION_SHARES
        )
        for _ in range(n_insertions):
            position = self._random.integers(1, max(len(word), 2))
            random_chars = self._random.choice(list(ascii_lowercase + digits), 4)
            word = (
                word[:position]
                + self._random.choice([" ", word[position - 1], *random_chars])
                + word[position:]
            )
        return word if n_insertions else " ".join(word)


def _distinct_char_ngrams(text: str, length: int) -> list[str]:
    return list(
        dict.fromkeys(
            text[start : start + length] for start in range(len(text) - length + 1)
        )
    )
