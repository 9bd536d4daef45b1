"""Toxicity scoring based on a clause grammar and an insult lexicon learned from labels.

Each match is treated as an independent probability that the document is toxic, so weights are additive
and the score is ``1 - exp(-total)``. The lexicon sets each insult's weight, and the grammar scales
it up when the clause targets someone and down when the insult is negated or in reported speech.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from ticketmart.llm.arrays import sorted_distinct, slice_by_text_size
from ticketmart.llm.grammar import SYMBOL_BY_WORD, ClauseGrammar, Symbol
from ticketmart.llm.lexicon import learn_lexicon, seed_lexicon, tokenize
from ticketmart.llm.training import sample_labelled_examples
from ticketmart.llm.words import Words
from ticketmart.storage.scratch import temporary_table

THREAT_WEIGHT = 0.7

_ASSESSMENT_TYPE = pa.struct({"score": pa.float64(), "clauses": pa.list_(pa.string())})


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon-based toxicity model.

    ``insults`` maps each word or stem to the probability that it alone makes a document toxic.
    """

    insults: Mapping[str, float] = field(default_factory=seed_lexicon)

    def assess(self, text: Column | str) -> Column:
        """Return a struct of the toxicity ``score`` (0 to 1) and the lowercased matching ``clauses``.

        Each distinct insult or threat counts once per document, using its highest-weighted clause.
        Threats are distinct if their harm verbs or targets differ.
        Null and empty texts score 0, and long texts are not truncated. The result depends only on
        the row's text, so duplicate rows get the same result and other columns have no effect.
        """
        insults = dict(self.insults)

        def assess(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            scorer = _Scorer(insults)
            for texts in batches:
                results = [
                    result
                    for rows in slice_by_text_size(texts)
                    for result in scorer.assess(texts[rows])
                ]
                yield pa.array(results, _ASSESSMENT_TYPE)

        return arrow_udf(assess, from_arrow_type(_ASSESSMENT_TYPE))(
            make_valid_utf8(text)
        )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep documents that score below the threshold, preserving all columns. Empty input returns no rows."""
    return documents.where(model.assess("text")["score"] < threshold)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_examples: int = 50_000,
    max_entries: int = 50_000,
) -> ToxicityModel:
    """Learn up to ``max_entries`` words and ``max_entries`` stems from up to ``max_examples`` labelled documents.

    Null labels and ids are ignored, and duplicate rows count once. With no labels, the seed lexicon is used.
    """
    with temporary_table(
        sample_labelled_examples(documents, labels, label_col, max_examples)
    ) as examples:
        return ToxicityModel(learn_lexicon(examples, max_entries))


class _Scorer:
    """Maps tokens to grammar symbols and runs the grammar on candidate lines."""

    def __init__(self, insults: Mapping[str, float]):
        self.weights = {
            entry: -math.log1p(-probability) for entry, probability in insults.items()
        }
        self.stem_lengths = {len(entry) - 1 for entry in insults if entry.endswith("*")}
        self.grammar = ClauseGrammar()

    def assess(self, texts: pa.Array) -> Iterator[dict]:
        tokens = tokenize(texts)
        token_ids, vocabulary = tokens.numbered()
        weights = self._weights_of(vocabulary)
        vocab_symbols = _lookup_values(vocabulary, SYMBOL_BY_WORD, Symbol.WORD)
        symbols = np.where(
            (vocab_symbols == Symbol.WORD) & (weights > 0), Symbol.INSULT, vocab_symbols
        )[token_ids]

        best_matches = [{} for _ in range(len(texts))]
        for row, line_start, line_end in _find_candidate_lines(
            tokens, np.isin(symbols, [Symbol.INSULT, Symbol.HARM])
        ):
            for match in self.grammar.matches(symbols[line_start:line_end].tolist()):
                token_index = line_start + match.position
                if match.symbol == Symbol.THREAT:
                    verb_index = next(
                        i
                        for i in reversed(range(line_start, token_index))
                        if symbols[i] == Symbol.HARM
                    )
                    key, weight = (
                        token_ids[verb_index],
                        token_ids[token_index],
                    ), THREAT_WEIGHT
                else:
                    key, weight = (
                        token_ids[token_index],
                        weights[token_ids[token_index]],
                    )
                span = (
                    tokens.starts[line_start + match.start],
                    tokens.ends[line_start + match.end - 1],
                )
                best_matches[row][key] = max(
                    (weight * match.factor, span), best_matches[row].get(key, ())
                )

        for row_matches in best_matches:
            spans = sorted({span for _, span in row_matches.values()})
            yield {
                "score": 1
                - math.exp(-math.fsum(weight for weight, _ in row_matches.values())),
                "clauses": [tokens.data[start:end].decode() for start, end in spans],
            }

    def _weights_of(self, words: pa.Array) -> np.ndarray:
        """Return each word's maximum weight across its exact and stem matches."""
        weights = _lookup_values(words, self.weights, 0.0)
        lengths = pc.utf8_length(words).to_numpy()
        for length in self.stem_lengths:
            stems = pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(words, 0, length), "*", ""
            )
            weights = np.maximum(
                weights, _lookup_values(stems, self.weights, 0.0) * (lengths > length)
            )
        return weights


def _lookup_values(
    keys: pa.Array, mapping: Mapping[str, float], default: float
) -> np.ndarray:
    indices = pc.index_in(keys, pa.array(list(mapping), pa.string())).fill_null(
        len(mapping)
    )
    return np.array([*mapping.values(), default])[indices.to_numpy()]


def _find_candidate_lines(
    tokens: Words, token_mask: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Return the text index, start token and end token of each line with a token selected by ``token_mask``."""
    is_newline = np.frombuffer(tokens.data, np.uint8)[tokens.starts] == ord("\n")
    line_offsets = np.append(0, np.flatnonzero(is_newline) + 1)
    lines = sorted_distinct(
        np.searchsorted(line_offsets, np.flatnonzero(token_mask), "right") - 1
    )
    return zip(
        tokens.text_of(line_offsets[lines]),
        line_offsets[lines],
        line_offsets[lines + 1],
    )
