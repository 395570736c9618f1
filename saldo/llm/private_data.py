"""Find personal data in texts: by patterns, and by a semi-Markov conditional random field where patterns are too strict.

The model scores whole stretches of tokens (how many digits, in which groups, with what between and around them) and
picks the boundaries and kinds that are likeliest together.  Personal data of these kinds holds a digit or an at sign, so
only such words and those beside them are scored; the rest of a text cannot change the result.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.llm.storage import id_column
from saldo.llm.words import per_slice

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
ADDRESS = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# A digit doubled as in a card's check sum.
DOUBLED = bytes.maketrans(b"0123456789", bytes([0, 2, 4, 6, 8, 1, 3, 5, 7, 9]))

TELLING = re.compile(r"[0-9@(\[](?:(?<=[0-9@])|at[)\]])")
REST_OF_WORD = re.compile(r"\S*")
NEXT_WORD = re.compile(r"[^\S\n]{1,3}\S+")
TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|\S")
# Tokens of the longest personal data that the model considers.
LONGEST = 16
# Tokens whose stretches are scored at once.
SCORED_TOKENS = 8_192
TRAINING_LINES = 800
TRAINING_ROUNDS = 80


def check_sum(digits: bytes) -> int:
    """The Luhn sum of ASCII digits, which 10 divides for a valid card number."""
    return sum(digits[::-2]) - 48 * len(digits[::-2]) + sum(digits[-2::-2].translate(DOUBLED))


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """What the patterns find, as (number of the kind, start, end); matches are leftmost and do not overlap within a kind."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        if domain := DOMAIN.match(text, at):
            start = at
            while start > free and text[start - 1] in MAILBOX:
                start -= 1
            if start < at:
                found.append((0, start, domain.end()))
                free = domain.end()
        at = text.find("@", max(at + 1, free))
    for match in ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) < 256 for part in match[0].split(".")):
            found.append((1, *match.span()))
    for match in CARD.finditer(text):
        if match.end() - match.start() > 15:
            digits = match[0].replace(" ", "").replace("-", "").encode()
            if 16 <= len(digits) <= 19 and check_sum(digits) % 10 == 0:
                found.append((2, *match.span()))
    if "+" in text:
        for match in PHONE.finditer(text):
            if 8 <= sum(map("0123456789".__contains__, match[0])) <= 15:
                found.append((3, *match.span()))
    return found


def telling_parts(text: str) -> list[tuple[int, int]]:
    """The parts of a text that can hold personal data: words with a digit or an at sign, and those beside them."""
    parts: list[tuple[int, int]] = []
    end = 0
    while found := TELLING.search(text, end):
        start = found.start()
        for _ in range(2):  # back to the word's begin, then over the word before
            while start > end and text[start - 1] != "\n" and text[start - 1].isspace():
                start -= 1
            while start > end and not text[start - 1].isspace():
                start -= 1
        end = REST_OF_WORD.match(text, found.end()).end()
        following = NEXT_WORD.match(text, end)
        stop = following.end() if following else end
        if parts and start <= parts[-1][1]:
            parts[-1] = (parts[-1][0], stop)
        else:
            parts.append((start, stop))
    return parts


class Tokens:
    """Tokens of the telling parts of texts, with running totals from which any stretch's features follow."""

    def __init__(self, texts: list[str | None]):
        rows, digits = [], 0
        self.parts: list[tuple[int, int]] = []
        for text_number, text in enumerate(texts):
            for begin, stop in telling_parts(text) if text else ():
                part, before = len(self.parts), begin
                self.parts.append((text_number, len(rows)))
                for token in TOKEN.finditer(text, begin, stop):
                    start, end = token.span()
                    word, size, sums = token[0], end - start, (0, 0)
                    number = word[0] in "0123456789"
                    if number:
                        even, odd = word[::2].encode(), word[1::2].encode()
                        plain = sum(even) + sum(odd.translate(DOUBLED)) - 48 * len(even)
                        crossed = sum(odd) + sum(even.translate(DOUBLED)) - 48 * len(odd)
                        sums = (crossed, plain) if digits % 2 == 0 else (plain, crossed)
                        digits += size
                    letters = word[0].isalpha()
                    large = number and (size > 3 or int(word) > 255)
                    rows.append((
                        part, start, end, size if number else 0, *sums, number, letters, word == "@" or word == "at", word == ".", word == "-",
                        word == "(" or word == "[", word == ")" or word == "]", word == "+", not number and not letters and word not in "@.-()[]+_%",
                        start > before, large, number and size == 4, number and size == 3,
                    ))
                    before = end
        table = np.array(rows, np.int64).reshape(-1, 19)
        self.part, self.start, self.end = table[:, 0], table[:, 1], table[:, 2]
        self.values = table[:, 3:]
        self.totals = np.vstack([np.zeros((1, 16), np.int64), np.cumsum(self.values, axis=0)])

    def stretches(self, begin: int = 0, stop: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """First and last token of every stretch that begins in a range and could be personal data."""
        count = len(self.part)
        first = np.repeat(np.arange(begin, min(count, stop or count)), LONGEST)
        last = first + np.tile(np.arange(LONGEST), len(first) // LONGEST)
        inside = last < count
        first, last = first[inside], last[inside]
        same = self.part[first] == self.part[last]
        return first[same], last[same]

    def features(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """A row of ones and zeros for each stretch."""
        held = self.totals[last + 1] - self.totals[first]
        digits, crossed, plain, numbers, letters, ats, dots, dashes, opened, closed, plus, others, gaps, large, fours, threes = held.T
        gaps = gaps - self.values[first, 12]
        whole = (self.totals[last + 1, 0] % 2 == 1) & (plain % 10 == 0) | (self.totals[last + 1, 0] % 2 == 0) & (crossed % 10 == 0)
        begins, ends = self.values[first], self.values[last]
        count, glued = len(self.part), np.zeros((2, len(first)), np.int64)
        # What touches the stretch on either side: 1 for a letter or digit, 2 for a sign, but for an opening bracket or the end of a clause.
        left, right = np.maximum(first - 1, 0), np.minimum(last + 1, count - 1)
        touching = (first > 0) & (self.part[left] == self.part[first]) & (begins[:, 12] == 0) & (self.values[left, 8] == 0)
        glued[0] = np.where(touching, np.where(self.values[left, 3] + self.values[left, 4] > 0, 1, 2), 0)
        touching = (last < count - 1) & (self.part[right] == self.part[last]) & (self.values[right, 12] == 0)
        after = np.minimum(right + 1, count - 1)
        clause_end = (self.values[right, 6] + self.values[right, 11] + self.values[right, 9] > 0) & ((self.part[after] != self.part[right]) | (self.values[after, 12] == 1) | (after == right))
        glued[1] = np.where(touching & ~clause_end, np.where(self.values[right, 3] + self.values[right, 4] > 0, 1, 2), 0)
        # A number next to the stretch, with only a space between.
        number_before = (first > 0) & (self.part[left] == self.part[first]) & (begins[:, 12] == 1) & (self.values[left, 3] == 1)
        number_after = (last < count - 1) & (self.part[right] == self.part[last]) & (self.values[right, 12] == 1) & (self.values[right, 3] == 1)
        one_hot = [
            np.minimum(value, most)[:, None] == np.arange(most + 1)
            for value, most in (
                (digits, 20), (numbers, 8), (ats, 2), (dots, 5), (letters, 4), (gaps, 5), (dashes, 4), (others, 1), (plus, 2), (large, 1), (glued[0], 2), (glued[1], 2),
            )
        ]
        card = whole & (digits >= 15) & (digits <= 19)
        signs = [
            np.ones(len(first), bool), number_before, number_after, opened == closed, (opened > 0) & (opened == closed), begins[:, 3] == 1, begins[:, 4] == 1, begins[:, 10] == 1, begins[:, 8] == 1,
            ends[:, 3] == 1, ends[:, 4] == 1, card, card & (letters == 0) & (others == 0), card & (fours == numbers), card & (numbers == 1),
            (numbers == 4) & (dots == 3) & (last - first == 6) & (large == 0) & (gaps == 0),
            (digits >= 9) & (digits <= 13) & (letters == 0) & (ats == 0) & (threes >= 2), (ats == 1) & (dots > 0) & (letters >= 2), (ats == 1) & (gaps == 0), (ats == 1) & (gaps == 2),
        ]
        return np.hstack([*one_hot, np.stack(signs, axis=1)]).astype(np.float32)


def made_up_lines(count: int, seed: int) -> list[tuple[str, list[tuple[int, int, int]]]]:
    """Invented lines to learn from, with the spans of the invented personal data in them.

    Personal data comes in many spellings, beside numbers that are none: dates, prices, versions, codes.
    """
    rng = random.Random(seed)

    def word(least: int = 2, most: int = 9) -> str:
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(least, most)))

    def number(size: int) -> str:
        return "".join(rng.choices("0123456789", k=size))

    def email() -> str:
        box = rng.choice([word(), f"{word()}.{word()}", f"{word()}{number(2)}", f"{word()}.{number(2)}", f"{word()}_{word()}", f"{word()}-{word()}"])
        site = rng.choice([f"{word()}.{word(2, 3)}", f"{word()}{number(1)}.{word()}.{word(2, 3)}", f"{word()}-{word()}.{word(2, 3)}"])
        return box + rng.choice(["@", "@", "@", " @ ", "(at)", "[at]", " (at) ", " [at] "]) + site

    def card() -> str:
        digits = number(rng.choice([15, 16, 16, 16]))
        digits = next(digits[:-1] + last for last in "0123456789" if check_sum((digits[:-1] + last).encode()) % 10 == 0)
        sizes = (4, 6, 5) if len(digits) == 15 else (4, 4, 4, 4)
        groups = [digits[sum(sizes[:i]) : sum(sizes[: i + 1])] for i in range(len(sizes))]
        return rng.choice(["", " ", "-", ".", " - "]).join(groups)

    def phone() -> str:
        a, b, c = number(3), number(3), number(4)
        return rng.choice([
            f"+{rng.randint(1, 99)} ({a}) {b}-{c}", f"({a}) {b}-{c}", f"({a}) {b} {c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"+{rng.randint(1, 99)} {a} {b} {c}",
            f"00{rng.randint(1, 99)} {a} {b} {c}", f"00{rng.randint(1, 99)}-{a}-{b}-{c}", f"+{rng.randint(1, 99)}/{a}/{b}{c}", f"1-{a}-{b}-{c}",
        ])

    def address() -> str:
        return ".".join(str(rng.randint(0, 255)) for _ in range(4))

    def other() -> str:
        digits = number(rng.choice([13, 15, 16, 16, 16, 18]))
        wrong = digits if check_sum(digits.encode()) % 10 else digits[:-1] + str((int(digits[-1]) + 1) % 10)
        return rng.choice([
            str(rng.randint(0, 3000)), number(rng.randint(1, 12)), f"{rng.randint(1, 28)}.{rng.randint(1, 12)}.{rng.randint(1950, 2030)}",
            f"{rng.randint(1950, 2030)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}", f"{rng.randint(0, 23)}:{number(2)}:{number(2)}", f"{number(2)}.{number(2)}",
            f"{rng.randint(1, 9)}.{rng.randint(0, 20)}.{rng.randint(0, 20)}", ".".join(number(1) for _ in range(rng.choice([5, 6]))),
            "".join(rng.choices("0123456789abcdef", k=rng.choice([8, 32, 40]))), f'"{"".join(rng.choices("0123456789abcdef", k=40))}"', wrong,
            " ".join(wrong[i : i + 4] for i in range(0, len(wrong), 4)), f"{number(3)}-{number(2)}", f"@{word()}", f"{number(1)} + {number(1)} = {number(2)}",
            f"{rng.randint(256, 999)}.{number(2)}.{number(1)}.{number(3)}", f"{number(3)},{number(3)},{number(3)}", f"({rng.randint(1, 99)})", f"{number(4)}-{number(4)}",
            f"{word()}{number(3)}", f"{number(3)} {number(3)}", f"978-{number(1)}-{number(2)}-{number(6)}-{number(1)}", f"{word()}@{word()}", " ".join(number(rng.randint(1, 3)) for _ in range(rng.randint(3, 9))),
        ])

    makers = (email, address, card, phone)
    lines = []
    for _ in range(count):
        text, spans = word().capitalize(), []
        for _ in range(rng.randint(1, 2)):
            text += " " + " ".join(word() for _ in range(rng.randint(0, 4))) + rng.choice([" ", " ", ": ", " (", " = "])
            text = re.sub(" +", " ", text)
            kind = rng.randrange(8)
            made = makers[kind]() if kind < 4 else other()
            if kind < 4:
                spans.append((kind, len(text), len(text) + len(made)))
            text += made + rng.choice(["", "", ".", ",", ")"]) + " " + word(2)
        lines.append((text, spans))
    return lines


def _log_sum(values: np.ndarray, axis: int = -1) -> np.ndarray:
    most = np.maximum(values.max(axis=axis, keepdims=True), -1e30)
    return np.log(np.maximum(np.exp(values - most).sum(axis=axis), 1e-30)) + most.squeeze(axis)


def train_span_model(lines: list[tuple[str, list[tuple[int, int, int]]]]) -> np.ndarray:
    """Fit a weight per feature and kind to the likelihood of the lines' spans among all ways to cut the lines.

    Tokens outside spans score zero, so that a stretch with a positive score is likelier than none.
    """
    tokens = Tokens([text for text, _ in lines])
    first, last = tokens.stretches()
    shape, length = tokens.features(first, last), last - first
    text_of = np.array([text for text, _ in tokens.parts])[tokens.part]
    known = {(text, start, end): kind for text, (_, spans) in enumerate(lines) for kind, start, end in spans}
    gold = np.zeros((len(first), len(KINDS)), np.float32)
    for row, at in enumerate(zip(text_of[first].tolist(), tokens.start[first].tolist(), tokens.end[last].tolist(), strict=True)):
        if at in known:
            gold[row, known[at]] = 1
    part, sizes = tokens.part[first], np.bincount(tokens.part)
    place = first - np.array([begin for _, begin in tokens.parts])[part]
    count, longest = len(sizes), sizes.max()
    weights = np.zeros((shape.shape[1], len(KINDS)), np.float32)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for turn in range(1, TRAINING_ROUNDS + 1):
        scores = shape @ weights
        grid = np.full((count, longest + LONGEST, LONGEST), -np.inf)
        grid[part, place, length] = _log_sum(scores)
        ahead = np.full((count, longest + LONGEST + 1), -np.inf)
        behind = np.full((count, longest + 2 * LONGEST + 1), -np.inf)
        ahead[:, 0], behind[np.arange(count), sizes] = 0, 0
        steps = np.arange(LONGEST)
        for step in range(1, longest + 1):
            back = steps[:step]
            ways = ahead[:, step - 1 - back] + grid[:, step - 1 - back, back]
            ahead[:, step] = _log_sum(np.hstack([ways, ahead[:, step - 1, None]]))
        for step in range(longest - 1, -1, -1):
            ways = np.hstack([grid[:, step] + behind[:, step + 1 : step + 1 + LONGEST], behind[:, step + 1, None]])
            behind[:, step] = np.where(step < sizes, _log_sum(ways), behind[:, step])
        total = ahead[np.arange(count), sizes]
        chance = np.exp(scores + (ahead[part, place] + behind[part, place + length + 1] - total[part])[:, None])
        slope = shape.T @ (gold - chance.astype(np.float32)) - 0.05 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights += 0.15 * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-6)
    return weights


def likeliest_spans(texts: list[str | None], weights: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """Per text, the spans (number of the kind, start, end) of the likeliest way to cut it."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    tokens = Tokens(texts)
    likely = []
    for begin in range(0, len(tokens.part), SCORED_TOKENS):
        first, last = tokens.stretches(begin, begin + SCORED_TOKENS)
        scores = tokens.features(first, last) @ weights
        good = np.flatnonzero(scores.max(axis=1) > 0)
        likely.append(np.stack((first[good], last[good], scores[good].argmax(axis=1), scores[good].max(axis=1)), axis=1))
    if not likely:
        return found
    # Only stretches with a positive score can be better than none: the best set of them without overlaps.
    rows = np.concatenate(likely)
    rows = rows[np.argsort(rows[:, 1], kind="stable")]
    ends = rows[:, 1]
    before = np.searchsorted(ends, rows[:, 0])
    best = np.zeros(len(rows) + 1)
    for i, score in enumerate(rows[:, 3]):
        best[i + 1] = max(best[i], best[before[i]] + score)
    i = len(rows)
    while i:
        if best[i] == best[i - 1]:
            i -= 1
            continue
        first, last, kind = rows[i - 1, :3].astype(int)
        found[tokens.parts[tokens.part[first]][0]].append((int(kind), int(tokens.start[first]), int(tokens.end[last])))
        i = before[i - 1]
    return found


def not_overlapping(added: list[tuple[int, int, int]], known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The added spans that share no character with a known one."""
    if not added or not known:
        return added
    order = sorted(known, key=lambda span: span[1])
    starts, reached = np.array([start for _, start, _ in order]), np.maximum.accumulate([end for *_, end in order])
    place = np.searchsorted(starts, [end for *_, end in added])
    return [span for span, i in zip(added, place, strict=True) if not i or reached[i - 1] <= span[1]]


def personal_data(docs: DataFrame, weights: np.ndarray | None = None) -> DataFrame:
    """Find email addresses, IP addresses, card numbers and telephone numbers in whole texts.

    Takes `doc_id` and `text`; other columns are ignored.  Returns one row per input row: doc_id and spans, each with
    kind, start, end (in characters, end exclusive) and strict: whether the patterns found it, or the model alone.
    Spans come by kind, then by start.  What the patterns find always stays, and the model adds only what does not
    overlap it.  Null and empty texts have no spans; repeated rows are searched each.
    """
    weights = train_span_model(made_up_lines(TRAINING_LINES, 1)) if weights is None else weights
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("strict", pa.bool_())])

    def search(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column("text").to_pylist()
        rows = []
        for text, added in zip(texts, likeliest_spans(texts, shared.value), strict=True):
            strict = pattern_spans(text) if text else []
            spans = sorted([(*own, True) for own in strict] + [(*own, False) for own in not_overlapping(added, strict)])
            rows.append([{"kind": KINDS[kind], "start": start, "end": end, "strict": known} for kind, start, end, known in spans])
        return pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "spans": pa.array(rows, pa.list_(span))})

    texts = docs.select(id_column(docs), F.col("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(per_slice(search), f"doc_id {kind}, spans array<struct<kind:string,start:long,end:long,strict:boolean>>")
