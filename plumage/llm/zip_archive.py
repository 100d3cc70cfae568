"""Members of a ZIP archive by range, without extracting it.

Reads the directory at the end of the file, in its 64-bit form where the archive
has one, and gives the place of members that are stored as they are.
"""

from __future__ import annotations

import struct
from typing import NamedTuple

END, END64, LOCATOR, ENTRY, LOCAL = b"PK\5\6", b"PK\6\6", b"PK\6\7", b"PK\1\2", b"PK\3\4"
FULL16, FULL32 = 2**16 - 1, 2**32 - 1


class Member(NamedTuple):
    start: int
    size: int


def _directory(file) -> tuple[int, int]:
    """Place and size of the central directory."""
    size = file.size()
    tail_at = max(0, size - FULL16 - 22)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(END)
    if end < 0:
        raise ValueError("not a complete ZIP archive")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if FULL16 == count or FULL32 in (length, start):
        place = end - 20 + tail_at
        sign, _, end64, _ = struct.unpack("<4sIQI", file.read_at(20, place))
        if sign != LOCATOR:
            raise ValueError("the ZIP archive lacks its 64-bit directory")
        record = file.read_at(56, end64)
        if record[:4] != END64:
            raise ValueError("the ZIP archive's 64-bit directory is damaged")
        length, start = struct.unpack_from("<QQ", record, 40)
    return start, length


def members(file) -> dict[str, Member]:
    """Place and size of every stored member's content, by name.  ``file`` offers ``size()`` and ``read_at()``."""
    start, length = _directory(file)
    directory, at, found = file.read_at(length, start), 0, {}
    while directory[at:at + 4] == ENTRY:
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, size, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46: at + 46 + name_size].decode()
        extra_at, at = at + 46 + name_size, at + 46 + name_size + extra_size + note_size
        while extra_at + 4 <= at - note_size:
            kind, field_size = struct.unpack_from("<HH", directory, extra_at)
            if kind == 1:  # 64-bit figures, only of those that don't fit above
                wide = iter(struct.unpack_from(f"<{field_size // 8}Q", directory, extra_at + 4))
                size = next(wide) if size == FULL32 else size
                packed = next(wide) if packed == FULL32 else packed
                header = next(wide) if header == FULL32 else header
            extra_at += 4 + field_size
        if method == 0:
            local = file.read_at(30, header)
            if local[:4] != LOCAL:
                raise ValueError(f"the ZIP archive's member {name} is damaged")
            found[name] = Member(header + 30 + sum(struct.unpack_from("<HH", local, 26)), size)
    return found
