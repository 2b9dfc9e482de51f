"""Generate fully synthetic PII training examples for use when no hand-labelled data exists.

Each example is filler text in which a name, secret or account appears with a cue and is repeated
without one. Hard negatives are mixed in: place names, checksums and cue words in non-PII contexts.
These are repeated too, so that the model cannot learn from repetition alone.
"""

import random
import re
import string
from collections.abc import Iterator

from textmatrix.llm.pii_features import CUE_WORDS, KEY_PREFIXES, SHORTEST_VARIANT

Span = tuple[str, int, int]

# Typical suffixes of surnames in several languages, and of English common nouns.
_SURNAME_SUFFIXES = (
    "son sen ski ska sky czyk ova ov ev enko vich escu ez etti elli ini berg stein mann qvist "
    "poulos oglu yan ian wicz moto mura ford worth eau"
).split()
_COMMON_NOUN_SUFFIXES = (
    "tion ment ing ity ness ance ence ure ware ics ogy ery ive ual ons ices".split()
)

# In these templates, <kind> is a random cue word of that kind and [kind:value] annotates PII.
_FIRST_MENTION_TEMPLATES = {
    "name": (
        "<title> [name:{last}]",
        "<title>. [name:{last}]",
        "<title> [name:{first} {last}]",
        "<title>. [name:{first} {last}]",
        "<greeting> [name:{last}],",
        "<greeting> [name:{first} {last}]",
        "<greeting> <title>. [name:{last}]",
        "<naming>: [name:{first} {last}]",
        "<naming> [name:{first} {last}]",
        "{word} <naming> <copula> [name:{first} {last}]",
        "{word} <naming> <copula> [name:{last}]",
        "{word} [name:{first} {last}] <speech>",
        "[name:{given} {last}]",
        "[name:{given} {last}]",
        "[name:{first} {last}] <living>",
        "{word} <addressing> [name:{first} {last}]",
        "{word} <calling> [name:{first} {family}]",
        *["[name:{first} {family}]", "{word} [name:{first} {family}]"] * 2,
    ),
    "secret": (
        '<credential> = "[secret:{secret}]"',
        "<credential>=[secret:{secret}]",
        "<credential>: [secret:{secret}]",
        '"<credential>": "[secret:{secret}]"',
        "<credential> <copula> [secret:{secret}]",
        "<credential> [secret:{secret}]",
        "[secret:{issued}]",
        "<credential>: [secret:{passphrase}]",
        "<credential>=[secret:{passphrase}]",
    ),
    "account": (
        "<account>: [account:{account}]",
        "<account>=[account:{account}]",
        "<account> [account:{account}]",
        "<account> <copula> [account:{account}]",
        "<account> <number> [account:{account}]",
        "<account> <number>: [account:{account}]",
    ),
}
_REPEAT_TEMPLATES = {
    "name": (
        *["[name:{last}]"] * 2,
        "[name:{last}]'s",
        "[name:{shouted}]",
        "[name:{variant}]",
        "{word} {homonym}",
    ),
    "secret": ("[secret:{secret}]", '"[secret:{secret}]"'),
    "account": ("[account:{account}]",),
}
_NON_PII_REPEAT_TEMPLATES = ("{first}", "{word} {everyday}", "{word} {everyday}")
_N_REPEATS = (0, 0, 1, 2, 4)
_HARD_NEGATIVE_TEMPLATES = (
    *(
        "{first}",
        "{first} {second}",
        "{first} {first} {first}",
        "{shouted}",
        "{word}: {first}",
    )
    * 2,
    *("{family}", "{word} {family}", "{first} " * 6 + "{first}") * 2,
    *(
        "{secret}",
        '{word} = "{secret}"',
        "{word}: {account}",
        "{account}",
        "{word} {count}.0",
    ),
    *(
        "{word} <copula> {first}",
        "{word} <copula> {secret}",
        "{word}. {short} <speech>",
    ),
    *(
        "<number> {count}",
        "<number>. {first}",
        "<account> {count}",
        "<credential> {count}",
    ),
    *(f"<{kind}> {{word}}" for kind in CUE_WORDS if kind != "given"),
    *(f"<{kind}> <copula> {{word}}" for kind in ("naming", "credential", "account")),
    *(
        f"<{kind}>. {{first}}"
        for kind in ("greeting", "naming", "speech", "credential", "account")
    ),
    *(f"<{kind}> {{first}}" for kind in ("credential", "account", "number")),
    *("<greeting> {thing}", "{first} {thing}", "{thing} {first}", "{first} {noun}") * 2,
    *("<calling> {first} {second}", "<article> {first} {second}", "{noun} {second}")
    * 2,
    *("{first}. {second}.\n{noun}", "{word}.\n{first}.\n{second}") * 2,
    *(
        "{family} {thing}",
        "{first} {noun} <speech>",
        "{first} {thing} <speech>",
        "{passphrase}",
    ),
)
_SEPARATORS = (" ",) * 36 + (", ", ". ", ". ", ".\n") * 3 + ("\n", ": ", ' "')
_NOISE_SEPARATORS = (" | ", "!! ", ",*** ", ".### ", "\n")


def generate_examples(n: int, seed: int = 0) -> Iterator[tuple[str, list[Span]]]:
    """Yield ``n`` synthetic texts, each with its ``(kind, start, end)`` spans."""
    rng = random.Random(seed)
    for _ in range(n):
        phrases = [_random_word(rng) for _ in range(40)]
        is_noisy = rng.random() < 0.15
        is_all_caps = rng.random() < (0.5 if is_noisy else 0.03)
        for template in rng.sample(_HARD_NEGATIVE_TEMPLATES, 8):
            phrases += _generate_mentions(
                template,
                _NON_PII_REPEAT_TEMPLATES if "<" in template else ("{word}",),
                rng,
            )
        for kind in rng.choices(("name", "name", "secret", "account"), k=2):
            # Names identified only by capitalization and suffix are undetectable in all-caps text.
            eligible = [
                t
                for t in _FIRST_MENTION_TEMPLATES[kind]
                if not (is_all_caps and "{family}" in t)
            ]
            phrases += _generate_mentions(
                rng.choice(eligible), _REPEAT_TEMPLATES[kind], rng
            )
        rng.shuffle(phrases)
        text, spans = _parse_annotations(
            _join_phrases(phrases, _NOISE_SEPARATORS if is_noisy else _SEPARATORS, rng)
        )
        yield text.upper() if is_all_caps else text, spans


def _generate_mentions(
    first: str, repeats: tuple[str, ...], rng: random.Random
) -> list[str]:
    """Render the ``first`` template and a random sample of ``repeats`` with the same values."""
    templates = [first, *rng.choices(repeats, k=rng.choice(_N_REPEATS))]
    values = _random_template_values(rng, "{family}" in first, "{passphrase}" in first)
    return [template.format(**values) for template in templates]


def _add_typo(word: str, rng: random.Random) -> str:
    """Randomly insert, substitute or delete a letter. May leave the word unchanged."""
    pos = rng.randint(1, len(word))
    letter = rng.choice(string.ascii_lowercase)
    return (
        word[:pos] + rng.choice((letter, letter, "")) + word[pos + rng.randint(0, 1) :]
    )


def _random_word(rng: random.Random, min_length: int = 1) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(min_length, 10)))


def _random_template_values(
    rng: random.Random, use_suffix: bool, use_passphrase: bool
) -> dict[str, str]:
    first = _random_word(rng, 3).title()
    stem = _random_word(rng, 3)[:6].title()
    family = stem + rng.choice(_SURNAME_SUFFIXES)
    passphrase = _random_word(rng, 4) * rng.randint(2, 4)
    last = family if use_suffix or rng.random() < 0.3 else _random_word(rng, 3).title()
    alphabet = rng.choice(
        (string.hexdigits.lower(), string.ascii_letters + string.digits)
    )
    code = "".join(rng.choices(alphabet, k=rng.choice((5, 10, 30, 38))))
    digits = str(rng.randrange(10**6, 10**10))
    account_numbers = digits, f"{digits[:3]}-00-{digits[-4:]}"
    return {
        "word": _random_word(rng),
        "short": _random_word(rng)[:3].title(),
        "count": str(rng.randrange(3000)),
        "given": rng.choice(CUE_WORDS["given"]).title(),
        "first": first,
        "everyday": first.lower(),
        "last": last,
        "family": family,
        "variant": _add_typo(last, rng) if len(last) > SHORTEST_VARIANT else last,
        "second": _random_word(rng, 3).title(),
        "noun": stem + rng.choice(_COMMON_NOUN_SUFFIXES),
        "thing": rng.choice(CUE_WORDS["thing"]).title(),
        "shouted": last.upper(),
        "homonym": last.lower(),
        "passphrase": passphrase,
        "secret": passphrase if use_passphrase else f"a{code}{rng.randrange(10)}",
        "issued": rng.choice(KEY_PREFIXES) + f"{code:0>16}7",
        "account": rng.choice(
            (*account_numbers, f"{_random_word(rng, 3)}{rng.randrange(100)}")
        ),
    }


def _join_phrases(
    phrases: list[str], separators: tuple[str, ...], rng: random.Random
) -> str:
    def sample_cue(placeholder: re.Match) -> str:
        word = rng.choice(CUE_WORDS[placeholder[1]])
        return rng.choice((word, word, word.title(), word.title(), word.upper()))

    text, separator = "", "."
    for phrase in phrases:
        text += phrase[0].upper() + phrase[1:] if "." in separator else phrase
        text += (separator := rng.choice(separators))
    return re.sub(r"<(\w+)>", sample_cue, text)


def _parse_annotations(annotated: str) -> tuple[str, list[Span]]:
    text, *parts = re.split(r"\[(\w+):(.*?)\]", annotated)
    spans = []
    for kind, value, trailing_text in zip(parts[::3], parts[1::3], parts[2::3]):
        spans.append((kind, len(text), len(text) + len(value)))
        text += value + trailing_text
    return text, spans
