"""Personal data in texts, by candidates and boosted trees.

Fixed formats (e-mail and IP addresses, payment card and international phone
numbers) are always reported.  Beyond them, generous patterns propose overlapping
candidates, such as national phone numbers, bank accounts or spelled-out e-mail
addresses.  Boosted trees judge each candidate by its format and context, and a
threshold per kind, set for precision, decides which to report.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pdforge.llm.boosted_trees import BoostedTrees

FORMATS = ["email", "ip", "card", "phone"]
JUDGED = ["spelled_email", "local_phone", "bank_account", "id_number"]

# Runs are taken whole (possessively), so a long run that leads nowhere is read once.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"([0-9]++)(?:\.([0-9]++)\.([0-9]++)\.([0-9]++))?")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_PART = re.compile(r"[^ ]+")

_CANDIDATES = {
    "spelled_email": re.compile(
        r"(?<![\w.])[\w.+-]{1,64}+(?: at | ?[\[(]at[\])] ?)[\w-]{1,63}(?:(?: dot | ?[\[(]dot[\])] ?|\.)[\w-]{2,63}){1,4}", re.I | re.A
    ),
    # Digits in groups of any size; see _phones.
    "local_phone": re.compile(r"(?<![\w.+-])\(?[0-9]++(?:(?:\)?[ ./-]\(?|\))[0-9]++)*(?![\w-])", re.A),
    "bank_account": re.compile(r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)", re.A),
    "id_number": re.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])", re.A),
}
# Words before a candidate that speak for or against it.
_FOR = re.compile(
    r"\b(?:phone|tel|telephone|telefon|mobile|cell|call|fax|mail|e-?mail|contact|write|reach|iban|account|konto|bank|ssn|social|security|passport)\b", re.I
)
_AGAINST = re.compile(
    r"\b(?:order|invoice|version|release|build|isbn|issn|page|pages|chapter|section|figure|table|ref|item|part|serial|score|date|year|look|meet|arrive)\b", re.I
)
# Words that stand before "at" in running text, and the usual ends of host names.
_NO_NAME = re.compile(
    r"(?:look\w*|me+t|us|me|him|her|it|them|arriv\w*|stay\w*|is|are|was|were|be|not|and|or|stop\w*|star\w+|point\w*|visit|available|found|sold|online|laugh\w*|work\w*|live\w*|held|only|here|there) ", re.I
)
_HOST_END = re.compile(r"\b(?:com|org|net|edu|gov|info|biz|io|co|eu|uk|de|fr|es|it|nl|ch|at|us|ca|au|example)\Z", re.I)
CONTEXT = 40


class Span(NamedTuple):
    """Code points ``start`` to ``end`` (exclusive) of a text."""

    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    """Check digit rule of payment cards."""
    values = [int(c) for c in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def is_bank_account(text: str) -> bool:
    """Remainder rule of international bank account numbers."""
    text = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


def known_formats(text: str) -> list[Span]:
    """Spans of the fixed formats, by kind and start.  Matches of a pattern don't
    overlap, and one that fails its check is dropped with all its characters."""
    found = []
    if "@" in text:
        found += [Span("email", *m.span()) for m in _EMAIL.finditer(text) if m[1]]
    if _DIGIT.search(text):
        if "." in text:
            found += [Span("ip", *m.span()) for m in _IP.finditer(text) if m[2] and all(_byte(g) for g in m.groups())]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(Span("card", *m.span()))
        if "+" in text:
            found += [Span("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_DIGIT.findall(m[0])) <= 15]
    return found


def _byte(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) <= 3 and int(digits or 0) <= 255


def _phones(start: int, run: str) -> Iterator[Span]:
    """Stretches of 7 to 15 digits in a run of digit groups: the run itself, or if it has
    more digits all that begin and end at a space, the longest first."""
    if len(run) < 7:
        return
    if len(_DIGIT.findall(run)) <= 15:
        parts = [(0, len(run))]
    else:
        parts = [m.span() for m in _PART.finditer(run)]
    sizes = [len(_DIGIT.findall(run, *p)) for p in parts]
    for k in range(len(parts)):
        ends, total = [], 0
        for n in range(k, len(parts)):
            total += sizes[n]
            if total > 15:
                break
            if total >= 7:
                ends.append(parts[n][1])
        yield from (Span("local_phone", start + parts[k][0], start + end) for end in reversed(ends))


def candidates(text: str) -> list[Span]:
    """Everything that might be personal data beyond the fixed formats; may overlap."""
    kinds = [k for k in JUDGED if k != "spelled_email"] if _DIGIT.search(text) else []
    lowered = text.lower()
    if " at " in lowered or "at]" in lowered or "at)" in lowered:
        kinds.append("spelled_email")
    found = []
    for kind in kinds:
        for m in _CANDIDATES[kind].finditer(text):
            found += _phones(m.start(), m[0]) if kind == "local_phone" else [Span(kind, *m.span())]
    return found


def features(text: str, span: Span) -> list[float]:
    """Format and context of a candidate, as numbers."""
    own, before = text[span.start : span.end], text[max(0, span.start - CONTEXT) : span.start]
    digits = _DIGIT.findall(own)
    groups = re.findall(r"[0-9]+", own)
    for_it, against = _FOR.findall(before), _AGAINST.findall(before)
    return [
        JUDGED.index(span.kind), len(own), len(digits), len(groups), max(map(len, groups), default=0),
        own.startswith("0") or own.startswith("(0"), len(set(re.findall(r"[^\w\s]", own))), own.count(" "),
        span.kind == "bank_account" and is_bank_account(own),
        bool(re.search(r"[\[(](?:at|dot)[\])]| dot ", own, re.I)),
        bool(_NO_NAME.match(own)), bool(_HOST_END.search(own)), len(for_it), len(against), before.rstrip().endswith((":", "(", "=")), before.rstrip()[-1:] in tuple("#$€£"),
    ]


def labelled_examples(seed: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Candidates with labels, from invented sentences around invented numbers: contact
    details on one side; dates, amounts, versions and order numbers on the other."""
    rng = np.random.default_rng(seed)
    number = lambda *sizes: [str(rng.integers(10 ** (n - 1), 10**n)) for n in sizes]
    pick = lambda *options: options[rng.integers(len(options))]
    word = lambda: "".join(rng.choice(list("abcdefghiklmnoprstu"), rng.integers(3, 9)))

    def account() -> str:
        rest = "".join(number(9, 9))
        check = 98 - int(rest + "131400") % 97  # letters DE stand for 13 and 14
        text = f"DE{check:02d}{rest}"
        return " ".join(text[k : k + 4] for k in range(0, len(text), 4)) if rng.random() < 0.5 else text

    ends = ["com", "org", "net", "de", "co.uk", "edu"]
    verbs = ["look", "meet us", "arrive", "found", "available", "it is", "sold", "stay"]
    personal = [
        lambda: pick("Phone: ", "Call ", "tel. ", "Mobile ", "Fax ", "reach me on ") + pick("0", "(0") + pick(") ", " ", "-").join(number(3, 4)).replace("(0", "") + pick(" ", "-") + number(4)[0],
        lambda: pick("Phone ", "call me ", "contact: ") + pick(" ", "-", ".").join(number(3, 3, 4)),
        lambda: pick("Phone: ", "Call ", "call me on ", "tel. ", "Mobile ", "contact: ", "reach me on ") + pick(
            lambda: f"0{number(2)[0]} {number(7)[0]}", lambda: f"0{number(3)[0]} {number(7)[0]}", lambda: f"0{number(4)[0]} {number(6)[0]}",
            lambda: number(10)[0], lambda: f"0{number(10)[0]}", lambda: "-".join(number(3, 4)),
        )(),
        lambda: pick("IBAN ", "account: ", "pay to ", "") + account(),
        lambda: pick("SSN ", "social security ", "security no. ", "") + "-".join(number(3, 2, 4)),
        lambda: pick("mail ", "write to ", "contact ", "") + pick(str, str.upper)(f"{word()}{pick(' at ', ' [at] ', '(at)')}{word()}{pick(' dot ', ' [dot] ', '(dot)', '.')}{pick(*ends)}"),
    ]
    other = [
        lambda: pick("on ", "date ", "") + pick("-", "/", ".").join(number(4, 2, 2)),
        lambda: pick("order ", "invoice ", "ref ", "item #") + pick("-", " ").join(number(3, 3, 4)),
        lambda: pick("pages ", "score ", "in ", "") + "-".join(number(2, 2)),
        lambda: pick("version ", "build ", "release ") + ".".join(number(2, 2, 3)),
        lambda: pick("part ", "serial ", "") + f"{pick('AB', 'XK', 'QR')}{' '.join(number(2))}{''.join(number(8))}",
        lambda: pick("order ", "part ", "item ") + "-".join(number(3, 2, 4)),
        lambda: f"{pick(*verbs)} at {word()}.{pick(word(), *ends)}",
        lambda: f"{pick(word(), *verbs)} at {pick('the', 'a', 'this', word())} dot {pick('on', 'in', 'and', word())} the {word()}",
        lambda: f"{word()} at {word()}.{word()}",
        lambda: pick("order ", "invoice ", "ref ", "item ", "serial ", "id ", "") + number(rng.integers(7, 15))[0],
        lambda: pick("order ", "invoice ", "part ", "") + " ".join(number(rng.integers(2, 5), rng.integers(5, 8))),
        lambda: " ".join(number(3, 3, 3)) + pick(" people", " km", " euros"),
    ]
    found, labels = [], []
    while len(found) < rows:
        label = int(rng.random() < 0.5)
        maker = (personal if label else other)[rng.integers(len(personal if label else other))]
        text = f"{word()} {word()} {maker()} {word()}"
        for span in candidates(text):
            found.append(features(text, span))
            labels.append(label)
    return np.array(found, float), np.array(labels, float)


@dataclass
class PersonalDataModel:
    """Boosted trees and the least chance at which each judged kind is reported."""

    trees: BoostedTrees
    thresholds: dict[str, float]


def fit_model(rows: int = 3_000, precision: float = 0.98, seed: int = 7) -> PersonalDataModel:
    """Fit on invented examples; thresholds are the lowest that reach ``precision`` on
    further examples, and 1 (never) where none does."""
    trees = BoostedTrees().fit(*labelled_examples(seed, rows))
    found, labels = labelled_examples(seed + 1, rows)
    chance, thresholds = trees.chance(found), {}
    for k, kind in enumerate(JUDGED):
        own = found[:, 0] == k
        order = np.argsort(-chance[own], kind="stable")
        hits = np.cumsum(labels[own][order]) / np.arange(1, own.sum() + 1)
        good = np.flatnonzero(hits >= precision)
        thresholds[kind] = max(0.5, float(chance[own][order][good[-1]])) if len(good) else 1.0
    return PersonalDataModel(trees, thresholds)


def finder(model: PersonalDataModel) -> Callable[[list[str | None]], list[list[Span]]]:
    """A function from texts to the spans of each, fixed formats first, then by kind
    and start.  Judged spans that overlap a fixed one or a likelier one are left out."""

    def find(texts: list[str | None]) -> list[list[Span]]:
        out = [known_formats(t or "") for t in texts]
        proposed = [(k, span) for k, t in enumerate(texts) if t for span in candidates(t)]
        if proposed:
            chance = model.trees.chance(np.array([features(texts[k], span) for k, span in proposed], float))
            chosen: dict[int, list[Span]] = {}
            taken: dict[int, bytearray] = {}  # by text, 1 for every character of a span
            for n in np.argsort(-chance, kind="stable"):
                k, span = proposed[n]
                if chance[n] >= model.thresholds[span.kind]:
                    if k not in taken:
                        taken[k] = bytearray(len(texts[k]))
                        for s in out[k]:
                            taken[k][s.start : s.end] = b"\1" * (s.end - s.start)
                    if 1 not in taken[k][span.start : span.end]:
                        taken[k][span.start : span.end] = b"\1" * (span.end - span.start)
                        chosen.setdefault(k, []).append(span)
            for k, spans in chosen.items():
                out[k] += sorted(spans, key=lambda s: (JUDGED.index(s.kind), s.start))
        return out

    return find


def find_personal_data(docs: DataFrame, model: PersonalDataModel | None = None) -> DataFrame:
    """``docs`` with a column ``personal_data``, an array of (kind, start, end) in code
    points, replacing one of that name.  Null and empty texts have none; every row
    is searched whole and on its own."""
    model = model or fit_model()
    columns = [c for c in docs.columns if c != "personal_data"]
    none = F.lit(None).cast("array<struct<kind:string,start:int,end:int>>")
    schema = docs.select(*columns, none.alias("personal_data")).schema
    at = columns.index("text")
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = finder(model)
        for batch in batches:
            found = [[s._asdict() for s in f] for f in find(batch.column(at).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found, spans)], [*batch.schema.names, "personal_data"]
            )

    return docs.select(*columns).mapInArrow(searched, schema)
