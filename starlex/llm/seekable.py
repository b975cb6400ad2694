"""Read and write the Zstandard seekable format: independent frames followed by a seek table of sizes and checksums."""

from collections.abc import Iterator
from struct import calcsize, pack, unpack

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from starlex.llm.batches import lengths_to_offsets

# Magic numbers and struct layouts. The seek table is a skippable frame, so standard tools can decompress the file.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_HEADER_FORMAT = "<II"
_ENTRY_FORMAT = "<III"
_FOOTER_FORMAT = "<IBI"


class DamagedFile(ValueError):
    """Raised when the seek table or a frame is corrupt."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class FrameWriter:
    """Appends compressed frames to a stream. Call ``finish`` after the last frame."""

    def __init__(self, stream: pa.NativeFile, level: int) -> None:
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(
            level=level, write_content_size=False
        )
        self._table = bytearray()

    def write(self, content: bytes) -> None:
        """Compress ``content`` and write it as one frame."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._table += pack(_ENTRY_FORMAT, len(frame), len(content), _checksum(content))

    def finish(self) -> None:
        """Write the seek table."""
        footer = pack(
            _FOOTER_FORMAT,
            len(self._table) // calcsize(_ENTRY_FORMAT),
            _CHECKSUM_FLAG,
            _SEEKABLE_MAGIC,
        )
        self._stream.write(
            pack(_HEADER_FORMAT, _SKIPPABLE_MAGIC, len(self._table) + len(footer))
            + self._table
            + footer
        )


class FrameReader:
    """Reads frames by index. ``sizes`` holds the decompressed size of each frame."""

    def __init__(self, file: pa.NativeFile, name: str) -> None:
        self._file = file
        self._name = name
        self._decompressor = zstandard.ZstdDecompressor()
        end = file.size() - calcsize(_FOOTER_FORMAT)
        n_frames, flags, magic = (
            unpack(_FOOTER_FORMAT, file.read_at(calcsize(_FOOTER_FORMAT), end))
            if end >= 0
            else (0, 0, 0)
        )
        start = end - n_frames * calcsize(_ENTRY_FORMAT)
        if (flags, magic) != (_CHECKSUM_FLAG, _SEEKABLE_MAGIC) or start < calcsize(
            _HEADER_FORMAT
        ):
            raise DamagedFile(f"{name} does not end in a seek table")
        table = (
            np.frombuffer(file.read_at(end - start, start), "<u4")
            .reshape(n_frames, 3)
            .astype(np.int64)
        )
        self._offsets = lengths_to_offsets(table[:, 0])
        self.sizes = table[:, 1]
        self._checksums = table[:, 2]
        if self._offsets[-1] + calcsize(_HEADER_FORMAT) != start:
            raise DamagedFile(f"the seek table of {name} does not match its size")

    def read(self, first: int, last: int) -> Iterator[bytes]:
        """Fetch frames ``first`` to ``last`` inclusive in one read and yield their checksum-verified contents."""
        offsets = self._offsets[first : last + 2].tolist()
        frames = memoryview(self._file.read_at(offsets[-1] - offsets[0], offsets[0]))
        for index, start, end in zip(range(first, last + 1), offsets, offsets[1:]):
            frame = frames[start - offsets[0] : end - offsets[0]]
            try:
                content = self._decompressor.decompress(
                    frame, max_output_size=max(self.sizes[index], 1)
                )
            except zstandard.ZstdError as error:
                raise DamagedFile(
                    f"frame {index} of {self._name} cannot be decompressed"
                ) from error
            if (
                len(content) != self.sizes[index]
                or _checksum(content) != self._checksums[index]
            ):
                raise DamagedFile(f"frame {index} of {self._name} fails its checksum")
            yield content
