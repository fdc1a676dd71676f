"""The English Snowball stemmer (Porter, "Snowball: A language for stemming algorithms", 2001; release 2)."""

import re

# Common English words that are excluded from search.
STOP_WORDS = frozenset("""
    i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she her hers herself
    it its itself they them their theirs themselves what which who whom this that these those am is are was were be
    been being have has had having do does did doing a an the and but if or because as until while of at by for with
    about against between into through during before after above below to from up down in out on off over under again
    further then once here there when where why how all any both each few more most other some such no nor not only
    own same so than too very s t can will just don should now
    """.split())

# Exception lists and suffix tables defined by the algorithm.
_IRREGULAR_STEMS = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
}
_INVARIANT = {"sky", "news", "howe", "atlas", "cosmos", "bias", "andes"}
_INVARIANT_SINGULARS = {
    "inning",
    "outing",
    "canning",
    "herring",
    "earring",
    "proceed",
    "exceed",
    "succeed",
}
_STEP_2_SUFFIXES = {
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "abli": "able",
    "entli": "ent",
    "izer": "ize",
    "ization": "ize",
    "ational": "ate",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "aliti": "al",
    "alli": "al",
    "fulness": "ful",
    "ousli": "ous",
    "ousness": "ous",
    "iveness": "ive",
    "iviti": "ive",
    "biliti": "ble",
    "bli": "ble",
    "ogi": "og",
    "fulli": "ful",
    "lessli": "less",
    "li": "",
}
_STEP_3_SUFFIXES = {
    "tional": "tion",
    "ational": "ate",
    "alize": "al",
    "icate": "ic",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
    "ative": "",
}
_STEP_4_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize ion".split(),
    "",
)
_REQUIRED_PRECEDING_CHARS = {"ogi": "l", "li": "cdeghkmnrt", "ion": "st"}

_VOWEL = re.compile("[aeiouy]")
_REGIONS = re.compile(
    "(gener|commun|arsen|.*?[aeiouy][^aeiouy]|.*)(.*?[aeiouy][^aeiouy]|.*)"
)
_SHORT_SYLLABLE = re.compile("(?:[^aeiouy][aeiouy][^aeiouywxY]|^[aeiouy][^aeiouy])$")


def lexeme_of(word: str) -> str | None:
    """Return a lowercase word's lexeme: None if empty or a stop word, its stem if alphabetic, else the word itself."""
    if not word or word in STOP_WORDS:
        return None
    return stem(word) if word.isalpha() else word


def compound_lexeme_of(word: str) -> str | None:
    """Like `lexeme_of`, but also stem hyphenated alphabetic words as a whole: `land-use` becomes `land-us`."""
    return (
        stem(word)
        if "-" in word and all(map(str.isalpha, word.split("-")))
        else lexeme_of(word)
    )


def stem(word: str) -> str:
    """Return the stem of a lowercase word."""
    if len(word) < 3 or word in _INVARIANT or word in _IRREGULAR_STEMS:
        return _IRREGULAR_STEMS.get(word, word)
    word = re.sub("(^|[aeiouy])y", r"\1Y", word)
    regions = _REGIONS.match(word)
    r1, r2 = regions.end(1), regions.end(2)
    word = _strip_plural_suffix(word)
    if word in _INVARIANT_SINGULARS:
        return word
    word = re.sub("(?<=.[^aeiouy])[yY]$", "i", _strip_verb_suffix(word, r1))
    word = _replace_suffix(word, _STEP_2_SUFFIXES, r1)
    word = _replace_suffix(word, _STEP_3_SUFFIXES, r2 if word.endswith("ative") else r1)
    word = _replace_suffix(word, _STEP_4_SUFFIXES, r2)
    last_index = len(word) - 1
    has_silent_e = word.endswith("e") and (
        last_index >= r2 or (last_index >= r1 and not _SHORT_SYLLABLE.search(word[:-1]))
    )
    if has_silent_e or (word.endswith("ll") and last_index >= r2):
        word = word[:-1]
    return word.replace("Y", "y")


def _strip_plural_suffix(word: str) -> str:
    if word.endswith("sses"):
        return word[:-2]
    if word.endswith(("ied", "ies")):
        return word[:-2] if len(word) > 4 else word[:-1]
    if (
        word.endswith("s")
        and not word.endswith(("us", "ss"))
        and _VOWEL.search(word[:-2])
    ):
        return word[:-1]
    return word


def _strip_verb_suffix(word: str, r1: int) -> str:
    suffix_match = re.search("(eed|ed|ing)(?:ly)?$", word)
    if not suffix_match:
        return word
    base = word[: suffix_match.start()]
    if suffix_match[1] == "eed":
        return base + "ee" if len(base) >= r1 else word
    if not _VOWEL.search(base):
        return word
    if re.search(r"([bdfgmnprt])\1$", base):
        return base[:-1]
    if base.endswith(("at", "bl", "iz")) or (
        len(base) == r1 and _SHORT_SYLLABLE.search(base)
    ):
        return base + "e"
    return base


def _replace_suffix(word: str, replacements: dict[str, str], region_start: int) -> str:
    """Replace the longest matching suffix, provided that it starts at or after `region_start`."""
    suffix = max(filter(word.endswith, replacements), key=len, default="")
    base = word.removesuffix(suffix)
    if (
        not suffix
        or len(base) < region_start
        or (
            suffix in _REQUIRED_PRECEDING_CHARS
            and base[-1] not in _REQUIRED_PRECEDING_CHARS[suffix]
        )
    ):
        return word
    return base + replacements[suffix]
