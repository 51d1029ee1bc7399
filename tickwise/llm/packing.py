"""Pack tokenised documents into training sequences of several context sizes."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from .common import text_slices
from .tokens import encoder

PIECES = (
    "doc_id long, doc_tokens long, start long, length long, sequence_id long, offset long, "
    "window long, step_id long, ids binary"
)
ROWS = 2_000  # pieces in one batch of output
_FIELDS = ["doc", "start", "length", "sequence", "offset", "window"]


def plan_pieces(lengths: list[int], windows: tuple[int, ...]) -> list[tuple[int, ...]]:
    """Place documents of the given token counts into sequences, longest windows first.

    A document is routed to the shortest window that holds it, or to the longest window,
    which it then fills several times over. Each window opens with a document of its own tier.
    The gap behind it takes whole documents of the shorter tiers while they fit, then the head of
    one that does not, and only when those have run out a document of the same tier is cut. Every
    sequence but the last few is thereby exactly full. What is left at the very end is cut into
    full shorter windows; fewer tokens than the shortest window form the only padded sequence.
    Returns (document, start, length, sequence, offset, window) with sequences numbered from 0.
    """
    queues = {w: deque() for w in windows}
    for doc, n in enumerate(lengths):
        queues[min((w for w in windows if w >= n), default=windows[0])].append((doc, 0, n))
    pieces: list[tuple[int, ...]] = []
    sequence = 0

    def take(queue: deque, room: int) -> tuple[int, int, int]:
        doc, start, n = queue.popleft()
        if n > room:
            queue.appendleft((doc, start + room, n - room))
            n = room
        return doc, start, n

    for i, window in enumerate(windows):
        own, shorter = queues[window], [queues[w] for w in windows[i + 1:]]
        while own:
            inside, room = [take(own, window)], window
            room -= inside[0][2]
            for whole in (True, False):
                for queue in shorter:
                    while room and queue and (not whole or queue[0][2] <= room):
                        inside.append(take(queue, room))
                        room -= inside[-1][2]
            while room and own:
                inside.append(take(own, room))
                room -= inside[-1][2]
            if room and shorter:
                # Nothing else is left anywhere: the next shorter window takes these tokens.
                shorter[0].extend(inside)
                break
            at = 0
            for doc, start, n in inside:
                pieces.append((doc, start, n, sequence, at, window))
                at += n
            sequence += 1
    return pieces


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int = 0,
    windows: tuple[int, ...] = (1024, 512, 256, 128),
    step_tokens: int = 65_536,
    pool_tokens: int = 4_000_000,
    control_as_text: bool = False,
) -> DataFrame:
    """Pack every document into sequences of at most ``windows[0]`` tokens; one row per piece.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A document is the ids of its
    whole text followed by ``end_id``, so null and empty texts are one token. Repeated rows are packed
    like any other, each on its own. ``ids`` holds a piece's ids as little-endian unsigned 32-bit
    integers, ``offset`` its place in the sequence. ``step_id`` groups sequences of one window whose
    sizes add up to ``step_tokens``, so that every training step costs the same; only the last group of each window
    in a task may hold less. ``control_as_text`` tells how control strings inside a text are read (see ``WordEncoder``).

    Each task packs what it reads in pools of about ``pool_tokens``; nothing is shuffled, and a pool
    leaves at most one sequence with padding. Ids come from the partition number, so a retried task
    writes the same rows.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, control_as_text).encode
        end = end_id.to_bytes(4, "little")
        first = TaskContext.get().partitionId() << 40
        sequences, steps = first, first
        open_steps: dict[int, tuple[int, int]] = {}  # per window, the step being filled and its room

        def emit(doc_ids: list, tokens: list[bytes]) -> Iterator[pa.RecordBatch]:
            nonlocal sequences, steps
            pieces = plan_pieces([len(t) // 4 for t in tokens], windows)
            step_of: dict[int, int] = {}
            for *_, sequence, _, window in pieces:
                if sequence not in step_of:
                    step, room = open_steps.get(window, (0, 0))
                    if not room:
                        step, room, steps = steps, max(1, step_tokens // window), steps + 1
                    step_of[sequence], open_steps[window] = step, (step, room - 1)
            # A few pieces at a time, so that a pool's ids are never copied as a whole.
            for begin in range(0, len(pieces), ROWS):
                some = pieces[begin:begin + ROWS]
                rows = dict(zip(_FIELDS, zip(*some)))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([doc_ids[d] for d in rows["doc"]], pa.int64()),
                        pa.array([len(tokens[d]) // 4 for d in rows["doc"]], pa.int64()),
                        pa.array(rows["start"], pa.int64()),
                        pa.array(rows["length"], pa.int64()),
                        pa.array([sequences + s for s in rows["sequence"]], pa.int64()),
                        pa.array(rows["offset"], pa.int64()),
                        pa.array(rows["window"], pa.int64()),
                        pa.array([step_of[s] for s in rows["sequence"]], pa.int64()),
                        pa.array([tokens[d][4 * s:4 * (s + n)] for d, s, n, *_ in some], pa.binary()),
                    ],
                    names=["doc_id", "doc_tokens", "start", "length", "sequence_id", "offset", "window", "step_id", "ids"],
                )
            sequences += len(step_of)

        doc_ids, tokens, held = [], [], 0
        for part in text_slices(batches):
            new = [ids + end for ids in encode(part.column("text").to_pylist())]
            doc_ids += part.column("doc_id").to_pylist()
            tokens += new
            held += sum(map(len, new)) // 4
            if held >= pool_tokens:
                yield from emit(doc_ids, tokens)
                doc_ids, tokens, held = [], [], 0
        if tokens:
            yield from emit(doc_ids, tokens)

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)
