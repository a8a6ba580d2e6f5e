"""Find licence notices in texts with ordered signature rules.

A rule is a regular expression with a label, a priority and a score, and it only runs on texts that hold its keywords.
Where the places of two rules overlap so that one contains the other, the rule of higher priority (or, at equal
priority, the longer place) suppresses the other.  Rules marked ``always`` are never suppressed and also report all
their places by word number.

Texts are compared in lower case (A-Z only) as UTF-8 bytes.  A word is a run of digits, letters and non-ASCII bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rillet._shipping import ship_package
from rillet.llm.license_texts import SENTENCES
from rillet.llm.text import alphanumeric_table, lower_table, slices, word_spans

WORD = rb"[0-9a-z\x80-\xff]"
GAP = rb"[^0-9a-z\x80-\xff]+"


class Rule(NamedTuple):
    label: str
    pattern: bytes
    keywords: tuple[tuple[bytes, ...], ...]  # of each group a text must hold one, with any white space for a space
    priority: int
    score: float
    always: bool = False


def phrase(words: str) -> bytes:
    """Pattern of whole words that stand consecutively, whatever parts them."""
    return rb"(?<!" + WORD + rb")" + GAP.join(words.encode().split()) + rb"(?!" + WORD + rb")"


def spaced(pattern: bytes) -> bytes:
    """The pattern with any white space, line ends too, for each of its spaces."""
    for old, new in ((b"[ -]", rb"(?:-|\s++)"), (b"[- ]", rb"(?:-|\s++)"), (b" ?", rb"\s*+"), (b" ", rb"\s++")):
        pattern = pattern.replace(old, new)
    return pattern


#: Phrases that count wherever they stand, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Licence families: label, how a notice names it (a regular expression over lower-case text), and what every such name holds.
FAMILIES = [
    ("apache", r"apache(?: software)?(?: license)?", "apache"),
    ("mit", r"mit(?: license)?|expat(?: license)?", "mit|expat"),
    ("bsd", r"(?:new |modified |simplified |original )?bsd(?: license)?|[0234]-clause bsd", "bsd"),
    ("gpl", r"(?:gnu )?general public license|gnu gpl|gplv?", "general public|gpl|gnu"),
    ("lgpl", r"(?:gnu )?(?:lesser|library) general public license|lgplv?", "lgpl|lesser|library"),
    ("agpl", r"(?:gnu )?affero general public license|agplv?", "agpl|affero"),
    ("gfdl", r"(?:gnu )?free documentation license|gfdl", "gfdl|free documentation"),
    ("mpl", r"mozilla public license|mpl", "mozilla|mpl"),
    ("epl", r"eclipse public license|epl", "eclipse|epl"),
    ("cddl", r"common development and distribution license|cddl", "common development|cddl"),
    ("cpl", r"common public license|cpl", "common public|cpl"),
    ("eupl", r"european union public licen[cs]e|eupl", "european union|eupl"),
    ("artistic", r"(?:perl )?artistic license", "artistic"),
    ("isc", r"isc license", "isc license"),
    ("zlib", r"zlib(?:/libpng)? license", "zlib"),
    ("boost", r"boost software license|bsl", "boost|bsl"),
    ("unlicense", r"unlicense", "unlicense"),
    ("wtfpl", r"wtfpl|do what the f\S* you want to public license", "wtfpl|do what"),
    ("cc0", r"cc0|creative commons zero", "cc0|commons zero"),
    ("cc-by-nc-nd", r"cc[ -]by-nc-nd|creative commons attribution-noncommercial-noderiv\w*", "nc-nd|attribution"),
    ("cc-by-nc-sa", r"cc[ -]by-nc-sa|creative commons attribution-noncommercial-sharealike", "nc-sa|attribution"),
    ("cc-by-nc", r"cc[ -]by-nc|creative commons attribution-noncommercial", "nc|attribution"),
    ("cc-by-nd", r"cc[ -]by-nd|creative commons attribution-noderiv\w*", "nd|attribution"),
    ("cc-by-sa", r"cc[ -]by-sa|creative commons attribution-sharealike", "sa|attribution"),
    ("cc-by", r"cc[ -]by|creative commons attribution", "cc by|cc-by|attribution"),
    ("odbl", r"open database license|odbl", "odbl|open database"),
    ("odc-by", r"open data commons attribution license|odc-by", "odc-by|data commons"),
    ("ofl", r"sil open font license|ofl", "ofl|open font"),
    ("python", r"(?:python software foundation|psf) license", "psf|python"),
    ("ruby", r"ruby license", "ruby"),
    ("php", r"php license", "php"),
    ("openssl", r"openssl license", "openssl"),
    ("postgresql", r"postgresql license", "postgresql"),
    ("ms-pl", r"microsoft public license|ms-pl", "microsoft|ms-pl"),
    ("ncsa", r"university of illinois(?:/ncsa)? open source license|ncsa license", "ncsa|illinois"),
    ("afl", r"academic free license|afl", "afl|academic"),
    ("osl", r"open software license|osl", "osl|open software"),
    ("sspl", r"server side public license|sspl", "sspl|server side"),
    ("busl", r"business source license|busl", "busl|business source"),
    ("elastic", r"elastic license", "elastic"),
]

#: Ways in which a notice cites a licence: the text around the name, what it must hold, priority and score.
FORMS = [
    (r"spdx-license-identifier:\s*(?:{name})(?:[- ]?v?\d+(?:\.\d+)*)?(?:-only|-or-later)?", "spdx-license-identifier", 90, 1.0),
    (r"(?:licen[sc]ed|released|distributed|available|published) (?:under|subject to) (?:the )?(?:terms of )?(?:the )?(?:{name})(?:,? (?:version |v\.?)?\d+(?:\.\d+)*)?", "under|subject to", 80, 0.95),
    (r"under (?:the )?(?:terms of )?(?:the )?(?:{name}),? (?:as published|version |v\.?)\d*(?:\.\d+)*", "under", 70, 0.9),
    (r"(?:{name}),? (?:version |v\.?)\d+(?:\.\d+)*", "v", 60, 0.8),
    (r"licen[cs]e ?: ?(?:the )?(?:{name})(?:,? (?:version |v\.?)?\d+(?:\.\d+)*)?", "license|licence", 75, 0.9),
    (r"(?:{name})[- ][1-4]\.[015]", ".0|.1|.5", 55, 0.8),
    (r"(?:{name})(?:(?<=licen[cs]e)| licen[cs]e)", "license|licence", 50, 0.7),
]

#: Notices that name no licence.
NOTICES = [
    Rule("copyright", rb"copyright (?:\(c\)|\xc2\xa9)?\s*\d{4}", ((b"copyright",),), 40, 0.6),
    Rule("copyright", rb"(?:\(c\)|\xc2\xa9) (?:copyright )?\d{4}", ((b"(c)", b"\xc2\xa9"),), 40, 0.5),
    Rule("public-domain", rb"(?:dedicated to|released into|in) the public domain", ((b"public domain",),), 60, 0.8),
    Rule("no-warranty", rb"provided \W?as is\W?,? without warranty", ((b"without warranty",),), 40, 0.6),
    Rule("permission", rb"permission is hereby granted,? free of charge", ((b"permission is hereby",),), 60, 0.8),
    Rule("redistribution", rb"redistribution and use in source and binary forms", ((b"redistribution and use",),), 60, 0.8),
    Rule("proprietary", rb"proprietary and confidential", ((b"proprietary and",),), 60, 0.8),
    Rule("no-reproduction", rb"(?:no part of this|may not be) \w+ ?(?:may be )?reproduced", ((b"reproduced",),), 50, 0.7),
]


def signature_rules() -> list[Rule]:
    """All rules, in order of priority: the phrases, sentences of licence texts, each family in each form, and the plain notices."""
    either = lambda words: tuple(words.encode().split(b"|"))
    rules = [Rule(label, phrase(words), tuple((word,) for word in words.encode().split()), 100, 1.0, True) for words, label in PHRASES.items()]
    for form, keyword, priority, score in FORMS:
        for label, name, names in FAMILIES:
            pattern = rb"(?<!" + WORD + rb")" + spaced(form.format(name=name).encode()) + rb"(?!" + WORD + rb")"
            rules.append(Rule(label, pattern, (either(keyword), either(names)), priority, score))
    whole = lambda pattern: rb"(?<!" + WORD + rb")(?s:" + spaced(pattern.encode()) + rb")"
    rules += [Rule(label, whole(pattern), (either(keywords),), 85, 0.95) for label, pattern, keywords in SENTENCES]
    return sorted([*rules, *(rule._replace(pattern=spaced(rule.pattern)) for rule in NOTICES)], key=lambda rule: -rule.priority)


class Place(NamedTuple):
    start: int
    end: int
    rule: Rule


class Scanner:
    """Applies rules to lower-case texts."""

    def __init__(self, rules: list[Rule]) -> None:
        self.rules = [(rule, re.compile(rule.pattern)) for rule in rules]
        self.keywords = list({word for rule in rules for group in rule.keywords for word in group})

    def places(self, text: bytes) -> list[Place]:
        """Where rules match and no other place suppresses theirs, in text order."""
        plain = b" ".join(text.split())
        there = {word for word in self.keywords if word in plain}
        found = [Place(*match.span(), rule) for rule, pattern in self.rules if all(not there.isdisjoint(group) for group in rule.keywords) for match in pattern.finditer(text)]
        kept, cluster, end = [], [], 0
        for place in sorted(found):  # only places that overlap, directly or through others, can suppress one another
            if place.start >= end:
                kept += self.strongest(cluster)
                cluster = []
            cluster.append(place)
            end = max(end, place.end)
        return kept + self.strongest(cluster)

    @staticmethod
    def strongest(places: list[Place]) -> list[Place]:
        kept: list[Place] = []
        for place in sorted(places, key=lambda p: (-p.rule.priority, p.start - p.end, p.start)):
            contained = lambda k: k.start <= place.start and place.end <= k.end or place.start <= k.start and k.end <= place.end
            if place.rule.always or not any(contained(k) for k in kept if not k.rule.always):
                kept.append(place)
        return sorted(kept)


def scan(docs: DataFrame, rules: list[Rule] | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document, in a pass without a shuffle; a null text is an empty one and a null key stays null.

    Gives ``key``, n_words, n_base (places of the phrases, all counted), first_word and last_word (the smallest and
    largest word, from 0, at which one starts, else null), base_labels and labels (of the phrases alone, and of all
    places kept; distinct, sorted, joined by commas) and score (the surest place's, from 0 to 1).
    """
    ship_package()
    rules = signature_rules() if rules is None else rules
    kind = docs.schema[key].dataType.simpleString()
    names = [key, "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner, lower, inside = Scanner(rules), lower_table(), alphanumeric_table()
        for batch in batches:
            for row, data, offsets in slices(batch.column(1)):
                data = lower[data]
                starts, _, first = word_spans(data, offsets, inside)
                out = []
                for i in range(len(offsets) - 1):
                    places = scanner.places(data[offsets[i] : offsets[i + 1]].tobytes())
                    base = np.searchsorted(starts[first[i] : first[i + 1]] - offsets[i], [p.start for p in places if p.rule.always]).tolist()
                    labels = [",".join(sorted({p.rule.label for p in places if p.rule.always >= always})) for always in (True, False)]
                    out.append((int(first[i + 1] - first[i]), len(base), min(base, default=None), max(base, default=None), *labels, max((p.rule.score for p in places), default=0.0)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(out)), *map(pa.array, zip(*out), types)], names=names)

    return docs.select(key, text).mapInArrow(run, f"{key} {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")
