"""Lexicon and regex voters (labelling functions), and lexicon mining from labelled texts.

Terms are matched against lowercased text with punctuation replaced by spaces and a space added at
both ends. So ``" idiot "`` is a whole word, ``" idiot"`` a stem and ``" shut up "`` a phrase.
"""

import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punchloom.functions.columns import expr_columns, named

_PUNCTUATION = re.compile(r"[^\w ]")
_STEM_LENGTHS = range(4, 10)
# Minimum support (in uncovered positive texts) and log-likelihood gain for a mined term.
_LEAST_SUPPORT, _LEAST_GAIN = 1.5, 11.0
_MIN_HITS_TO_COVER = 2


def parse_whole_word_terms(terms_csv: str) -> frozenset[str]:
    """Parse a comma-separated list of lowercase words and phrases into whole-word terms."""
    return frozenset(f" {entry.strip()} " for entry in terms_csv.split(","))


def _normalize_text(text: str | None) -> str:
    return f" {_PUNCTUATION.sub(' ', (text or '').lower())} "


@dataclass(frozen=True)
class Voters:
    """Named lexicons and RE2 patterns, each searched for in the full text."""

    lexicons: Mapping[str, frozenset[str]] = field(default_factory=dict)
    patterns: Mapping[str, str] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, *self.patterns]

    def with_lexicons(self, lexicons: Mapping[str, frozenset[str]]) -> "Voters":
        return Voters({**self.lexicons, **lexicons}, self.patterns)

    def with_terms(self, terms: Iterable[str]) -> "Voters":
        """Return a copy with one additional voter per term, named after that term."""
        return self.with_lexicons({term: frozenset([term]) for term in terms})

    def only(self, names: Collection[str]) -> "Voters":
        mappings = (self.lexicons, self.patterns)
        return Voters(
            *(
                {name: mapping[name] for name in mapping if name in names}
                for mapping in mappings
            )
        )

    def hits(self, texts: pa.Array) -> list[list[int]]:
        """Return a sorted list of indices into ``names`` for each text, with one entry per hit.

        A lexicon has one hit per distinct matched word, and a pattern has at most one hit.
        """
        voters_by_term = defaultdict(list)
        for voter, terms in enumerate(self.lexicons.values()):
            for term in terms:
                voters_by_term[term].append(voter)
        automaton = ahocorasick.Automaton()
        for term in voters_by_term:
            automaton.add_word(term, term)
        automaton.make_automaton()

        hits_by_row = [set() for _ in range(len(texts))]
        for text, hits in zip(texts, hits_by_row) if voters_by_term else ():
            normalized = _normalize_text(text.as_py())
            for end_index, term in automaton.iter(normalized):
                word = normalized[
                    end_index + 1 - len(term) : normalized.index(" ", end_index)
                ]
                hits.update((voter, word) for voter in voters_by_term[term])
        for voter, pattern in enumerate(self.patterns.values(), len(self.lexicons)):
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, pattern)
            ).to_pylist():
                hits_by_row[row].add((voter, pattern))
        return [sorted(voter for voter, _ in hits) for hits in hits_by_row]

    def hits_in(self, text: Column | str) -> Column:
        @F.arrow_udf("array<int>")
        def hits(texts: pa.Array) -> pa.Array:
            return pa.array(self.hits(texts), pa.list_(pa.int32()))

        return hits(text)


# Common abusive English terms, and patterns for abusive phrasing and obfuscated spellings.
ABUSE_VOTERS = Voters(
    lexicons={
        "insults": parse_whole_word_terms(
            "clown, cretin, idiot, idiots, imbecile, jerk, loser, moron, morons"
        ),
        "contempt": parse_whole_word_terms(
            "brainless, disgusting, dumb, pathetic, stupid, worthless"
        ),
        "dehumanising": parse_whole_word_terms(
            "filth, lowlife, scum, scumbag, subhuman, trash, vermin"
        ),
        "profanity": parse_whole_word_terms(
            "asshole, bastard, bitch, bullshit, fuck, fucking, shit"
        ),
        "hostility": parse_whole_word_terms(
            "drop dead, go to hell, i hate you, kill yourself, shut up"
        ),
    },
    patterns={
        "name calling": r"(?i)\byou(?:'re| are) (?:nothing but|such an?|an? (?:complete|total))\b",
        "threat": r"(?i)\b(?:i|we)(?:'ll| will) (?:beat|destroy|hurt|kill) you\b",
        "masked profanity": r"(?i)\b(?:a\$\$hole|b[*1!]tch|f\*+c?k|sh[*1!]t)",
        "digits for letters": r"(?i)\b(?:1d[i1][o0]t|id1[o0]t|l0ser|m0r[o0]n|stup1d)",
    },
)


@dataclass(frozen=True)
class SampleHits:
    """The ``labels`` of a bounded sample, and a sparse matrix of hit counts by voter and row."""

    labels: np.ndarray
    voters: np.ndarray
    rows: np.ndarray
    hits: np.ndarray

    @classmethod
    def collect(cls, examples: DataFrame, voters: Voters) -> "SampleHits":
        table = examples.select("label", voters.hits_in("text").alias("hits")).toArrow()
        return cls.of(table["label"].to_numpy(), table["hits"].combine_chunks())

    @classmethod
    def of(cls, labels: np.ndarray, hits: pa.ListArray) -> "SampleHits":
        """Build from the output of :meth:`Voters.hits`, with entries sorted by voter."""
        voters = hits.flatten().to_numpy().astype(np.int64)
        entries = voters << 32 | hits.value_parent_indices().to_numpy()
        entries, counts = np.unique(entries, return_counts=True)
        return cls(labels, entries >> 32, entries & 0xFFFFFFFF, counts)


def rank_predictive_terms(examples: DataFrame) -> list[str]:
    """Return all words and stems in a sample that predict a high ``label``, strongest first."""

    @F.arrow_udf("string")
    def distinct_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            [" ".join(set(_normalize_text(text.as_py()).split())) for text in texts]
        )

    word = F.explode_outer(F.split(distinct_words("text"), " "))
    stems = ", ".join(f"left(term, {length + 1})" for length in _STEM_LENGTHS)
    totals = named(marked="round(sum(marked), 6)", hits="sum(hits)")
    predictive_terms = (
        examples.select("label", word.alias("word"))
        .groupBy(*named(term="' ' || word || ' '"))
        .agg(*named(marked="sum(label)", hits="count(word)"))
        .filter("hits > 0")
        .withColumns(
            expr_columns(term=f"explode(array_distinct(array(term, {stems})))")
        )
        .groupBy("term")
        .agg(*totals)
        .filter(f"marked >= {_LEAST_SUPPORT} AND marked > hits / 2")
        .select(*named(weakness="-pow(marked, 3) / pow(hits, 2)"), "term")
    )
    return [row.term for row in sorted(predictive_terms.collect())]


def mine_lexicons(examples: DataFrame) -> dict[str, frozenset[str]]:
    """Mine small word, stem and combined lexicons that each predict the labels of ``examples``."""
    terms = rank_predictive_terms(examples)
    sample = SampleHits.collect(examples, Voters().with_terms(terms))
    is_word = np.array([term.endswith(" ") for term in terms], bool)
    return {
        "mined words": _greedy_cover(terms, is_word, sample),
        "mined stems": _greedy_cover(terms, ~is_word, sample),
        "mined words and stems": _greedy_cover(terms, np.ones_like(is_word), sample),
    }


def _greedy_cover(
    terms: list[str], eligible: np.ndarray, sample: SampleHits
) -> frozenset[str]:
    """Greedily select terms by their hits in positive texts that are not yet covered.

    A text is covered after two hits. This excludes benign words that only co-occur with offensive
    ones, while keeping offensive words that rarely appear alone.
    """
    labels, term_ids, row_ids, hits = (
        sample.labels,
        sample.voters,
        sample.rows,
        sample.hits,
    )
    selected = set()
    coverage = np.zeros(len(labels), int)
    while True:
        is_uncovered = coverage < _MIN_HITS_TO_COVER
        mask = eligible[term_ids] & is_uncovered[row_ids]
        term_ids, row_ids, hits = term_ids[mask], row_ids[mask], hits[mask]
        total_hits, positive_hits, support = (
            np.bincount(term_ids, weights, len(terms))
            for weights in (hits, hits * labels[row_ids], labels[row_ids])
        )
        eligible = (positive_hits > total_hits / 2) & (support >= _LEAST_SUPPORT)
        base_rate = np.clip(
            labels[is_uncovered].sum() / max(is_uncovered.sum(), 1), 0.03, 0.5
        )
        gains = _log_likelihood_ratios(
            total_hits[eligible], positive_hits[eligible], base_rate
        ).round(6)
        if gains.max(initial=0) < _LEAST_GAIN:
            return frozenset(selected)
        # Break ties by length: the longest term is the least likely to cause false positives.
        candidates = np.flatnonzero(eligible)
        best = max(
            candidates[gains == gains.max()], key=lambda term_id: len(terms[term_id])
        )
        selected.add(terms[best])
        coverage[row_ids[term_ids == best]] += hits[term_ids == best]
        for candidate in candidates:
            if terms[candidate].startswith(terms[best]) or terms[best].startswith(
                terms[candidate]
            ):
                eligible[candidate] = False


def _log_likelihood_ratios(
    hits: np.ndarray, positive_hits: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the log-likelihood ratio of each observed positive rate against ``base_rate``."""
    rate = np.minimum(positive_hits / hits, 1 - 1e-9)
    return hits * (
        rate * np.log(rate / base_rate)
        + (1 - rate) * np.log((1 - rate) / (1 - base_rate))
    )
