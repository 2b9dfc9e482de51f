"""Tokenization, features and graph edges for the random field that labels PII.

Features never include the word itself, only its shape and suffix, the surrounding punctuation and
the category of nearby cue words. This lets a model generalize to unseen names and secrets.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from textmatrix.llm.arrays import hash_rows, lengths_to_offsets, segment_ids, find_runs
from textmatrix.llm.words import code_points

# Context words that precede or follow PII in English, German, French and Spanish, by category.
CUES = {
    "title": "mr mrs ms miss dr prof professor sir herr frau monsieur madame mme señor señora sra",
    "greeting": "dear hello hi regards sincerely thanks hallo lieber liebe bonjour cher chère hola",
    "naming": "name author contact signed patient customer attn nom nombre llamo",
    "calling": "named called",
    "addressing": "ask call email meet met pay paid tell thank",
    "speech": "said says wrote writes told asked replied sagte schrieb dijo",
    "living": "lives lived born died married retired wohnt habite vive",
    "article": "the a an this our your in at near",
    "thing": (
        "all airport association avenue bank building center centre church city club college "
        "company council county court department everyone group hall hospital hotel house inc "
        "institute island lake ltd market museum national new north office park river road school "
        "south square state states station street team there united university valley west world"
    ),
    "given": (
        "alice anna bob carlos david elizabeth emma hans james jane jean jennifer john josé juan "
        "laura linda maria marie mary michael paul peter pierre robert sarah thomas william"
    ),
    "copula": "is was ist est",
    "number": "number no nr id nummer numéro número",
    "credential": (
        "password passwd pwd passphrase passwort contraseña secret token key apikey api_key "
        "api-key access_token auth_token secret_key client_secret bearer"
    ),
    "account": "user username login account handle ssn passport iban konto compte cuenta",
}
# Four-character prefixes of well-known providers' access keys. A matching token is itself a cue.
KEY_PREFIXES = ("AIza", "AKIA", "ghp_", "gho_", "sk_l", "xoxb", "xoxp")
_KEY_CUE = len(CUES) + 1
CUE_WORDS = {kind: words.split() for kind, words in CUES.items()}
_CUE_KINDS = {kind: cue_id for cue_id, kind in enumerate(CUES, 1)}
_CUE_NUMBERS = {
    word: _CUE_KINDS[kind] for kind, words in CUE_WORDS.items() for word in words
}
# These common words only count as cues after a non-linking cue, as in "name is" and "passport no".
_LINKING_CUES = _CUE_KINDS["copula"], _CUE_KINDS["number"]
# Cues that follow a name, and cues that are evidence against a name, respectively.
_FOLLOWING_CUES = _CUE_KINDS["speech"], _CUE_KINDS["living"]
_NON_PII_CUES = _CUE_KINDS["article"], _CUE_KINDS["thing"]

# Character class bit flags. Tokens consist of the first four classes; a space has no flag.
(
    _LOWER,
    _UPPER,
    _DIGIT,
    _JOINER,
    _QUOTE,
    _OTHER,
    _COMMA,
    _STOP,
    _COLON,
    _EQUALS,
    _NEWLINE,
) = (1 << k for k in range(11))
_TOKEN_CHAR_MASK = _LOWER | _UPPER | _DIGIT | _JOINER
_PUNCTUATION = {",": _COMMA, ".": _STOP, ":": _COLON, "=": _EQUALS, "\n": _NEWLINE}
_PUNCTUATION |= dict.fromkeys("_-", _JOINER) | dict.fromkeys("\"'`‘’“”", _QUOTE)

# The gap before a token is classified by its highest set bit. A shape combines a form with one of
# four length classes.
SPACE_GAP = 0
_COLON_GAP = 5
_EQUALS_GAP = 6
_NEWLINE_GAP = 7
_SMALL, _CAPITALIZED, _CAPITALS, _MIXED_CASE, _DIGITS, _ALPHANUMERIC = range(6)
_LENGTH_CLASS = np.array([0] * 2 + [1] * 4 + [2] * 14 + [3])

# Each feature template combines (attribute, offset) pairs, relative to the current token.
_TEMPLATES = (
    (("cue", 0),),
    (("shape", 0), ("cue", 0)),
    (("form", 0), ("gap", 0), ("form", -1)),
    (("form", 0), ("gap", 0), ("cue", -1)),
    (("form", 0), ("gap", 1), ("cue", 1)),
    (("form", 0), ("cue", -1), ("cue", -2)),
    (("gap", 0), ("cue", -1)),
    (("gap", 0), ("cue", -2)),
    (("gap", 0), ("form", 0)),
    (("shape", 0), ("gap", 0), ("cue", -1)),
    (("form", 0), ("gap", 1), ("form", 1)),
    (("form", 0), ("paired", 1), ("cue", -1)),
    (("form", 1), ("paired", 1), ("cue", 2)),
    (("ending", 0),),
    (("ending", 1),),
    (("echoes", 0), ("echoes", 1)),
)
_CARDINALITIES = {"form": 6, "shape": 6 * 4, "gap": 8, "cue": _KEY_CUE + 1}
_CARDINALITIES |= {"paired": 2, "echoes": 2, "ending": 1 << 14}
_FEATURE_OFFSETS = lengths_to_offsets(
    [math.prod(_CARDINALITIES[name] for name, _ in template) for template in _TEMPLATES]
)
N_FEATURES = int(_FEATURE_OFFSETS[-1])
# Edge kinds: adjacent tokens, repeated tokens, lowercased repeats, and spelling variants.
N_EDGE_KINDS = 4
# Capitalized words in this length range are variants if they match after deleting at most one
# letter from each.
SHORTEST_VARIANT, LONGEST_VARIANT = 5, 24


class Tokens(NamedTuple):
    """Columnar token attributes. A token is a run of letters, digits, ``_`` and ``-``.

    ``word`` is a case-insensitive word id that indexes ``spellings``, the UTF-32 vocabulary.
    Suffix hashes are only computed for capitalized tokens.
    """

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    word: np.ndarray
    shape: np.ndarray
    gap: np.ndarray
    cue: np.ndarray
    last_three: np.ndarray
    spellings: pa.Array

    @property
    def paired(self) -> np.ndarray:
        """Whether each token directly follows a different capitalized word, as a surname does."""
        return (
            (self.gap == SPACE_GAP)
            & (np.roll(self.form, 1) == _CAPITALIZED)
            & ~self.echoes
        )

    @property
    def ending(self) -> np.ndarray:
        """The suffix hash of ``paired`` tokens. A standalone word's suffix is too weak a signal."""
        return self.last_three * self.paired

    @property
    def echoes(self) -> np.ndarray:
        """Whether each token repeats the immediately preceding token."""
        return (self.gap == SPACE_GAP) & (self.word == np.roll(self.word, 1))

    @property
    def form(self) -> np.ndarray:
        """The token shape without its length class."""
        return self.shape >> 2

    def at(self, name: str, offset: int) -> np.ndarray:
        """Return an attribute of the token at a relative ``offset`` from each token.

        Positions outside the document are padded with a newline for ``gap``, and 0 otherwise.
        """
        values = np.roll(getattr(self, name), -offset)
        doc_starts, n_tokens = find_runs(self.doc)
        for step in range(abs(offset)):
            pad_indices = doc_starts + (step if offset < 0 else n_tokens - 1 - step)
            values[pad_indices[n_tokens > step]] = _NEWLINE_GAP if name == "gap" else 0
        return values


def tokenize(texts: pa.Array) -> Tokens:
    """Tokenize all texts, with token offsets measured in code points."""
    characters, lengths = code_points(pc.binary_join_element_wise("", texts, "", "\n"))
    alphabet = np.r_[:128, np.unique(characters[characters > 127])]
    flags, lowercased = np.zeros(alphabet[-1] + 1, np.uint16), np.zeros(
        alphabet[-1] + 1, np.uint32
    )
    flags[alphabet] = [_character_bit(chr(code)) for code in alphabet]
    lowercased[alphabet] = [ord(chr(code).lower()[0]) for code in alphabet]
    flags, lowercased = flags.take(characters), lowercased.take(characters)

    # Runs alternate between gaps and tokens, starting and ending with a gap.
    run_starts, run_lengths = find_runs(flags & _TOKEN_CHAR_MASK > 0)
    run_flags = np.bitwise_or.reduceat(flags, run_starts)
    start = run_starts[1::2]
    size = run_lengths[1::2]
    buffers = [None, pa.py_buffer(4 * run_starts), pa.py_buffer(lowercased)]
    runs = pa.Array.from_buffers(pa.large_binary(), len(run_starts) - 1, buffers)
    words = runs.take(np.arange(1, len(run_starts), 2)).dictionary_encode()
    cue_indices = (
        pc.index_in(words.dictionary, _encode_lowercase(_CUE_NUMBERS))
        .fill_null(-1)
        .to_numpy()
    )

    offsets = lengths_to_offsets(lengths)
    doc = segment_ids(np.diff(np.searchsorted(start, offsets)))
    word = words.indices.to_numpy()
    forms = np.array(
        [
            [_token_form(token_flags, first_flag) for first_flag in range(16)]
            for token_flags in range(16)
        ]
    )
    shape = 4 * forms[run_flags[1::2], flags[start]] + _LENGTH_CLASS.take(
        size, mode="clip"
    )
    gap = np.frexp(run_flags[:-1:2] >> 4)[1]
    cue = np.array([*_CUE_NUMBERS.values(), 0])[cue_indices][word]
    is_linking = np.isin(cue, _LINKING_CUES)
    cue[is_linking & np.roll(is_linking | (cue == 0), 1)] = 0
    long_tokens = np.flatnonzero(size >= len(_LENGTH_CLASS) - 1)
    prefixes = pc.binary_slice(
        words.dictionary.take(word[long_tokens]), 0, 4 * lowercased.itemsize
    )
    cue[
        long_tokens[np.flatnonzero(pc.is_in(prefixes, _encode_lowercase(KEY_PREFIXES)))]
    ] = _KEY_CUE

    capitalized = np.flatnonzero((shape >> 2 == _CAPITALIZED) & (size > 3))
    last_pos = (start + size - 1)[capitalized]
    suffix_hash = np.zeros(len(start), np.int16)
    suffix_hash[capitalized] = (
        hash_rows(lowercased[last_pos - k] for k in range(3)) % _CARDINALITIES["ending"]
    )
    start = start - offsets[doc] - 1
    int16_attrs = (a.astype(np.int16) for a in (shape, gap, cue))
    return Tokens(
        doc, start, start + size, word, *int16_attrs, suffix_hash, words.dictionary
    )


def extract_features(tokens: Tokens) -> Iterator[np.ndarray]:
    """Yield an array of per-token feature ids for each template."""
    attributes = {spec: tokens.at(*spec) for spec in set().union(*_TEMPLATES)}
    for base_id, template in zip(_FEATURE_OFFSETS, _TEMPLATES):
        local_id = 0
        for name, offset in template:
            local_id = local_id * _CARDINALITIES[name] + attributes[name, offset]
        yield base_id + local_id


def build_edges(
    tokens: Tokens, scores: np.ndarray | None = None
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the source and target token indices for each edge kind.

    Skip edges connect a word's anchor to all other occurrences of the word and its variants in the
    document, regardless of distance. A token has at most one edge of each kind to an anchor.
    """
    has_next = np.flatnonzero(tokens.doc[1:] == tokens.doc[:-1])
    is_lower = tokens.form == _SMALL
    doc_word_key = tokens.doc << 32 | tokens.word
    anchors = select_anchors(tokens, scores)

    def build_skip_edges(
        sources: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Connect each target word's first source to all its occurrences in the document."""
        target_keys, first_idx = np.unique(doc_word_key[targets], return_index=True)
        matches = np.flatnonzero(np.isin(doc_word_key, target_keys))
        return (
            sources[first_idx][np.searchsorted(target_keys, doc_word_key[matches])],
            matches,
        )

    anchor, repeat = build_skip_edges(anchors, anchors)
    case_compatible = is_lower[anchor] | ~is_lower[repeat]
    is_repeat = case_compatible & (anchor != repeat)
    variant_anchor, variant = build_skip_edges(*_match_variants(tokens, anchors))
    return [
        (has_next, has_next + 1),
        (anchor[is_repeat], repeat[is_repeat]),
        (anchor[~case_compatible], repeat[~case_compatible]),
        (variant_anchor[~is_lower[variant]], variant[~is_lower[variant]]),
    ]


def select_anchors(tokens: Tokens, scores: np.ndarray | None = None) -> np.ndarray:
    """Select one anchor per document and word among tokens near a cue, highest margin first.

    The anchor is the occurrence whose ``scores[label, token]`` most favour an entity over label 0.
    On ties, or without scores (e.g. before a model is trained), the first occurrence is used.
    """
    is_lower = tokens.form == _SMALL
    prev_cues = (tokens.at("cue", -1), tokens.at("cue", -2))
    follows_cue = [(cue > 0) & ~np.isin(cue, _NON_PII_CUES) for cue in prev_cues]
    is_eligible = ~is_lower | np.isin(tokens.gap, (_COLON_GAP, _EQUALS_GAP))
    near_cue = (tokens.cue == _CUE_KINDS["given"]) | follows_cue[0]
    near_cue |= follows_cue[1] & (tokens.gap == SPACE_GAP) & ~np.roll(is_lower, 1)
    near_cue |= np.isin(tokens.at("cue", 1), _FOLLOWING_CUES)
    # Two consecutive capitalized words act as cues for each other.
    is_pair_end = tokens.paired & (tokens.form == _CAPITALIZED)
    candidates = np.flatnonzero(
        is_eligible & near_cue | is_pair_end | np.roll(is_pair_end, -1)
    )
    if scores is not None:
        candidates = candidates[
            np.argsort(-entity_margins(scores, candidates), kind="stable")
        ]
    _, first_idx = np.unique(
        tokens.doc[candidates] << 32 | tokens.word[candidates], return_index=True
    )
    return candidates[np.sort(first_idx)]


def entity_margins(scores: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the best entity score minus the label 0 score for the tokens at ``indices``."""
    return scores[1:, indices].max(axis=0) - scores[0, indices]


def spelling_keys(tokens: Tokens, indices: np.ndarray) -> pa.Table:
    """Return ``(key, number)`` rows for fuzzy matching. ``number`` is a position in ``indices``.

    Two words match if they share a key. The keys are the spelling itself and, for words that can
    have variants, every single-letter deletion except that of the first letter.
    """
    spellings = tokens.spellings.take(tokens.word[indices])
    size = tokens.end[indices] - tokens.start[indices]
    allows_variants = np.isin(tokens.form[indices], (_CAPITALIZED, _CAPITALS))
    size = size * (
        allows_variants & (size >= SHORTEST_VARIANT) & (size <= LONGEST_VARIANT)
    )
    keys = [pa.table({"key": spellings, "number": np.arange(len(indices))})]
    for char_pos in range(1, size.max(initial=0)):
        rows = np.flatnonzero(size > char_pos)
        key = pc.binary_replace_slice(
            spellings.take(rows), 4 * char_pos, 4 * char_pos + 4, b""
        )
        keys.append(pa.table({"key": key, "number": rows}))
    return pa.concat_tables(keys).combine_chunks()


def _match_variants(
    tokens: Tokens, anchors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair ``anchors`` with tokens of lower-ranked spelling variants, best anchor first."""
    candidates = np.flatnonzero(
        (tokens.form != _SMALL) & np.isin(tokens.doc, tokens.doc[anchors])
    )
    indices = np.r_[anchors, candidates]
    _, first_idx = np.unique(
        tokens.doc[indices] << 32 | tokens.word[indices], return_index=True
    )
    indices = indices[np.sort(first_idx)]
    keys = spelling_keys(tokens, indices).sort_by("number")
    rank = keys["number"].to_numpy()
    key = keys["key"].combine_chunks().dictionary_encode()
    group_keys = tokens.doc[indices[rank]] << 32 | key.indices.to_numpy()
    _, first_idx, group_ids = np.unique(
        group_keys, return_index=True, return_inverse=True
    )
    best_rank = rank[first_idx][group_ids]
    matches = np.flatnonzero((best_rank < len(anchors)) & (best_rank != rank))
    matches = matches[np.argsort(best_rank[matches], kind="stable")]
    return indices[best_rank[matches]], indices[rank[matches]]


def _encode_lowercase(words: Iterable[str]) -> pa.Array:
    return pa.array(
        [word.lower().encode("utf-32-le") for word in words], pa.large_binary()
    )


def _character_bit(character: str) -> int:
    if character.isalnum():
        return (
            _DIGIT if character.isdigit() else _UPPER if character.isupper() else _LOWER
        )
    return _PUNCTUATION.get(character, 0 if character.isspace() else _OTHER)


def _token_form(token_flags: int, first_flag: int) -> int:
    """Classify a token's form from its combined character flags and its first character's flag."""
    if token_flags & _DIGIT:
        return _ALPHANUMERIC if token_flags & (_LOWER | _UPPER) else _DIGITS
    if not token_flags & _UPPER:
        return _SMALL
    if not token_flags & _LOWER:
        return _CAPITALS
    return _CAPITALIZED if first_flag == _UPPER else _MIXED_CASE
