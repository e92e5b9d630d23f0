"""PII candidate span extraction and the labeling functions that vote on each candidate.

Every pattern runs in linear time in the text length. Where a failed match would be retried from each later character
of the same run, a second alternative outside group 1 consumes the run instead.
"""

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

FOR, AGAINST, ABSTAIN = 1, -1, 0

_CONTEXT_CHARS = 32
_NAME = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,24}"


class Candidate(NamedTuple):
    """A candidate span with its text and surrounding context. Offsets are in code points; ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    value: str
    before: str
    after: str


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)
    luhn_terms = (
        sum(divmod(int(digit) * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(digits))
    )
    return 14 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_ip(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


def _is_phone(value: str) -> bool:
    return 10 <= len(_extract_digits(value)) <= 15


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _is_social_security_number(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


class PiiKind(NamedTuple):
    """Detection and validation rules for one kind of PII.

    ``trigger`` is a cheap prefilter regex that matches any text containing a candidate. ``cues`` are context keywords.
    A ``certain`` kind bypasses voting: every match that passes ``check`` is PII.
    """

    trigger: str
    pattern: str
    check: Callable[[str], bool] | None
    cues: str
    certain: bool = False


_PHONE_CUES = "call|fax|mobile|móvil|phone|tel|telefon|teléfono|téléphone|whatsapp"

PII_KINDS = {
    "email": PiiKind(
        "@",
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++)|[A-Za-z0-9._%+-]+",
        None,
        "contact|correo|courriel|email|kontakt|mail|write",
        certain=True,
    ),
    "ip": PiiKind(
        r"[0-9]\.[0-9]+\.[0-9]",
        r"([0-9]++(?:\.[0-9]++){3})|[0-9]+",
        _is_ip,
        "client|host|ip|server",
        True,
    ),
    "card": PiiKind(
        "[0-9]([ -]?[0-9]){12}",
        "([0-9](?:[ -]?[0-9]){12,}+)|[0-9](?:[ -]?[0-9])*+",
        _is_card,
        "amex|card|carte|karte|mastercard|tarjeta|visa",
        certain=True,
    ),
    "phone": PiiKind(
        r"\+[0-9]", r"(\+[0-9][ ().0-9-]+[0-9])", _is_phone, _PHONE_CUES, certain=True
    ),
    "local_phone": PiiKind(
        "[0-9]{3}[ .-][0-9]{4}",
        r"(?<![\w+(])(?<![0-9][ .-])((?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{4})(?![ .-]?[0-9])",
        None,
        _PHONE_CUES,
    ),
    "national_id": PiiKind(
        "[0-9]-[0-9]{2}-[0-9]",
        r"\b([0-9]{3}-[0-9]{2}-[0-9]{4})\b",
        _is_social_security_number,
        "security|ssn",
    ),
    "iban": PiiKind(
        "[A-Z]{2}[0-9]{2}",
        r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?)\b",
        _is_iban,
        "account|compte|cuenta|iban|konto",
    ),
    "secret": PiiKind(
        "[0-9][A-Za-z0-9_-]{9}|[A-Za-z0-9_-]{9}[0-9]",
        r"(?<![A-Za-z0-9_-])(?=[A-Za-z0-9_-]{20})(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])([A-Za-z0-9_-]+)",
        None,
        "apikey|auth|bearer|key|passwd|password|secret|token",
    ),
    "name": PiiKind(
        r"\p{Lu}\p{Ll}+ \p{Lu}\p{Ll}",
        rf"\b(?=({_NAME} {_NAME})\b)",
        None,
        "dear|dr|frau|herr|madame|monsieur|mr|mrs|ms|name|señor|señora|signed",
    ),
}

# Gazetteers: common given and family names, capitalised non-name words, and issuer prefixes for cards and API keys.
GIVEN_NAMES = frozenset(
    """aaron abigail adam ahmed aisha alain albert alberto alejandro alexander ali alice amanda amelia amy ana andrea
    andreas andrew andré angela anna anne anthony antoine antonio arthur ashley ava barbara benjamin bernard betty brian
    camila camille carlos carmen carol catherine charles charlotte chloe christian christine christopher claire claudia
    cristina daniel david deborah diego dieter dolores donald donna edward elena elizabeth emily emma eric ethan eva
    fatima felix fernando francisco frank françois gabriel george grace hannah hans helen henry hiroshi hugo isabel
    isabella isabelle ivan jack jacob jacques james jane jason javier jean jeffrey jennifer jessica john jonathan jorge
    joseph joshua josé juan julia julie jürgen karen karl katherine kenneth kevin klaus laura laurent lena liam linda
    lisa louis lucas lucía luis lukas manuel marc marco margaret maria marie mark marta martin mary maría mateo matthew
    mei melissa mia michael michel michelle miguel mohammed monika nancy nathalie nicholas nicolas nicole noah olga
    oliver olivia omar pablo patricia patrick paul paula pedro peter petra philippe pierre pilar priya rachel rafael
    rahul rebecca richard robert ronald rosa ruth ryan sabine samuel sandra sara sarah sebastian sergio sofia sophia
    sophie stefan stephanie stephen steven susan sylvie teresa thomas timothy ursula valentina victoria wei william
    wolfgang yuki""".split()
)
FAMILY_NAMES = frozenset(
    """adams allen alonso baker bauer becker bernard bonnet braun brown campbell carter castro chen clark collins cruz
    davies davis dubois dupont durand díaz edwards evans fischer flores fournier garcia garcía girard harris hughes
    jones kelly khan kim klein koch kumar lambert laurent lee lefebvre leroy lewis liu martin meyer michel miller
    mitchell moore morales moreau morel moreno morgan morris murphy muñoz müller navarro nguyen ortiz parker patel petit
    phillips ramos reyes richter rivera roberts rogers rojas romero rossi roux ruiz santos sato schmidt schneider schulz
    schäfer scott silva simon singh smith stewart tanaka taylor torres turner wagner walker wang weber williams wright
    zhang""".split()
)
COMMON_WORDS = frozenset(
    """academy act airport annual avenue award bank bay beach bridge building castle center centre church city club
    college commons company county court day edition foundation gallery garden general group hospital hotel house
    institute island lake library license market mount museum national new news north page palace park policy prize
    project public report review river road saint school service software south square stadium states station street
    system the theatre tower united university valley version""".split()
)
ISSUED_PREFIXES = {
    "card": ("34", "37", "4", "51", "52", "53", "54", "55"),
    "secret": ("AKIA", "ghp_", "sk-", "xoxb-"),
}

# Context keywords that indicate a non-personal number or code.
_NEGATIVE_CUES = "build|checksum|commit|doi|hash|invoice|isbn|md5|order|revision|serial|sha|sha1|sha256|sku|version"
# Context that precedes a non-person entity name, and context that follows a person's name.
_NON_PERSON_PREFIX_PATTERN = r"\b(?:an?|das|der|die|el|la|le|the|this|(?:brand|company|domain|file|product|project) name)\W+$"
_PERSON_SUFFIX_PATTERN = r",? (?:asked|dijo|explained|replied|sagte|said|says|told|was born|who|writes|wrote)\b"
_FAMILY_NAME_SUFFIXES = (
    "berg",
    "escu",
    "ez",
    "mann",
    "ov",
    "ova",
    "sen",
    "ski",
    "son",
    "stein",
)
_STANDARD_FORMATS = {
    "email": r"[^.@][^@]*@.+\.[A-Za-z]{2,}",
    "card": r"[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}",
    "phone": r"\+[0-9]{1,3} \(?[0-9]{1,4}\)?(?:[ -][0-9]{2,4}){2,4}",
    "local_phone": r"\([0-9]{3}\) [0-9]{3}-[0-9]{4}|[0-9]{3}-[0-9]{3}-[0-9]{4}",
}


def find_candidates(text: str, kind: str) -> Iterator[Candidate]:
    """Yield the candidate spans of one PII kind, from left to right."""
    for match in re.finditer(PII_KINDS[kind].pattern, text):
        if match[1]:
            start, end = match.span(1)
            before = text[max(start - _CONTEXT_CHARS, 0) : start]
            after = text[end : end + _CONTEXT_CHARS]
            yield Candidate(kind, start, end, match[1], before, after)


def is_certain(span: Candidate) -> bool:
    """Return whether the span is PII regardless of the labeling functions' votes."""
    return PII_KINDS[span.kind].certain and passes_check(span) != AGAINST


def _has_preceding_cue(cue_pattern: str, span: Candidate) -> bool:
    """Return whether any of the three words before the span matches ``cue_pattern``."""
    return any(
        re.fullmatch(cue_pattern, word)
        for word in re.findall(r"[^\W_]+", span.before.lower())[-3:]
    )


def usual_format(span: Candidate) -> int:
    """Pattern: vote for values in the standard format of their kind."""
    pattern = _STANDARD_FORMATS.get(span.kind)
    return (
        FOR
        if pattern and len(span.value) < 256 and re.fullmatch(pattern, span.value)
        else ABSTAIN
    )


def passes_check(span: Candidate) -> int:
    """Pattern: vote on the result of checksum, range and length validation."""
    validator = PII_KINDS[span.kind].check
    return ABSTAIN if validator is None else FOR if validator(span.value) else AGAINST


def placeholder(span: Candidate) -> int:
    """Pattern: vote against values with at most two distinct alphanumeric characters, such as 000-000-0000."""
    return AGAINST if len(set(re.sub(r"[\W_]", "", span.value))) <= 2 else ABSTAIN


def quoted_key(span: Candidate) -> int:
    """Pattern: vote for quoted 128-, 160- or 256-bit hex strings, which are typical of generated keys."""
    is_quoted = (
        span.kind == "secret"
        and span.before[-1:] == span.after[:1]
        and span.after[:1] in ("'", '"')
    )
    is_hexadecimal = len(span.value) in (32, 40, 64) and re.fullmatch(
        "[0-9a-fA-F]+", span.value
    )
    return FOR if is_quoted and is_hexadecimal else ABSTAIN


def entropy(span: Candidate) -> int:
    """Pattern: vote for secrets with higher Shannon entropy than any hex digest, and against low-entropy ones."""
    if span.kind != "secret":
        return ABSTAIN
    bits = sum(
        count * math.log2(len(span.value) / count)
        for count in Counter(span.value).values()
    ) / len(span.value)
    return FOR if bits > 4.4 else AGAINST if bits < 2.5 else ABSTAIN


def family_ending(span: Candidate) -> int:
    """Pattern: vote for names that end in a common family name suffix."""
    return (
        FOR
        if span.kind == "name" and span.value.endswith(_FAMILY_NAME_SUFFIXES)
        else ABSTAIN
    )


def family_name(span: Candidate) -> int:
    """Gazetteer: vote for names that end in a known family name."""
    return (
        FOR
        if span.kind == "name" and span.value.rpartition(" ")[2].lower() in FAMILY_NAMES
        else ABSTAIN
    )


def given_name(span: Candidate) -> int:
    """Gazetteer: vote for names and emails that start with a known given name."""
    return (
        FOR
        if span.kind in ("name", "email")
        and re.match(r"\w*", span.value)[0].lower() in GIVEN_NAMES
        else ABSTAIN
    )


def common_word(span: Candidate) -> int:
    """Gazetteer: vote against name candidates that contain a common word, title or salutation."""
    words = span.value.lower().split() if span.kind == "name" else ()
    return (
        AGAINST
        if any(
            word in COMMON_WORDS or re.fullmatch(PII_KINDS["name"].cues, word)
            for word in words
        )
        else ABSTAIN
    )


def issued_prefix(span: Candidate) -> int:
    """Gazetteer: vote for card numbers and keys with a known issuer prefix."""
    return FOR if span.value.startswith(ISSUED_PREFIXES.get(span.kind, ())) else ABSTAIN


def cue_before(span: Candidate) -> int:
    """Context: vote for spans preceded by a cue for their kind, and against secrets assigned to an unrelated name."""
    if _has_preceding_cue(PII_KINDS[span.kind].cues, span):
        return FOR
    return (
        AGAINST
        if span.kind == "secret" and span.before.rstrip("'\" ").endswith((":", "="))
        else ABSTAIN
    )


def spoken_of(span: Candidate) -> int:
    """Context: vote on whether a name candidate refers to a person or to another type of entity."""
    if span.kind != "name":
        return ABSTAIN
    if re.search(_NON_PERSON_PREFIX_PATTERN, span.before.lower()):
        return AGAINST
    return FOR if re.match(_PERSON_SUFFIX_PATTERN, span.after) else ABSTAIN


def counter_cue_before(span: Candidate) -> int:
    """Context: vote against spans preceded by a cue for non-personal data."""
    return AGAINST if _has_preceding_cue(_NEGATIVE_CUES, span) else ABSTAIN


def inside_path(span: Candidate) -> int:
    """Context: vote against spans embedded in a longer path or identifier."""
    return (
        AGAINST if re.search(r"[\w/]", span.before[-1:] + span.after[:1]) else ABSTAIN
    )


LABELERS = (
    usual_format,
    passes_check,
    placeholder,
    quoted_key,
    entropy,
    family_ending,
    family_name,
    given_name,
    common_word,
    issued_prefix,
    cue_before,
    spoken_of,
    counter_cue_before,
    inside_path,
)


def extract_span_features(span: Candidate) -> list[int]:
    """Return extra binary features for the final classifier that no labeling function votes on."""
    return [
        *(int(span.kind == kind) for kind in PII_KINDS),
        int(span.before.endswith(("'", '"'))),
        int(span.before.rstrip("'\" ").endswith((":", "="))),
        int(span.value.isalnum()),
    ]
