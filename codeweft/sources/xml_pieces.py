"""Split a large XML document at record boundaries, so that it can be parsed in parallel.

Split points are found by counting start and end tags. Each chunk is wrapped in copies of its
ancestor tags. The document is then well-formed if and only if all of its chunks are, so
validation is left to the parser.
"""

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np

_NON_ELEMENT_MARKUP = re.compile(
    rb"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:]]>|\Z)|<\?.*?(?:\?>|\Z)", re.DOTALL
)
_START_TAG = re.compile(rb"""<([^\s<>/]*+)(?:[^<>"']++|"[^<"]*+"|'[^<']*+')*+>?""")
_EMPTY_TAG = re.compile(_START_TAG.pattern + rb"(?<=/>)")


def split_document(content: bytes, depth: int, chunk_bytes: int) -> Iterator[dict]:
    """Yield chunks of a document whose records are nested ``depth`` levels below the root.

    Each chunk has its ``file_bytes`` and counts of what precedes it: ``sections_before`` (sections
    by local name), ``records_before`` (records in the section where it starts) and
    ``positions_before`` (records in the whole document).
    """
    prior_counts = {"sections_before": [], "records_before": 0, "positions_before": 0}
    # Not splittable: DTD entities can expand to tags, and UTF-16 encodes tags differently.
    if len(content) <= chunk_bytes or b"\0" in content[:4] or b"<!DOCTYPE" in content:
        yield prior_counts | {"file_bytes": content}
        return

    *ancestor_offsets, record_offsets = _find_start_tag_offsets(content, depth)
    section_tags = [
        _START_TAG.match(content, offset)
        for offsets in ancestor_offsets[1:]
        for offset in offsets
    ]
    section_names = [tag[1].rpartition(b":")[2] for tag in section_tags]
    split_indices = np.flatnonzero(np.diff(record_offsets // chunk_bytes)) + 1
    prefix, start = b"", 0
    # Non-ASCII section names cannot be compared without knowing the encoding, so skip splitting.
    for record_index in (
        split_indices.tolist() if all(map(bytes.isascii, section_names)) else []
    ):
        end = record_offsets[record_index]
        ancestor_indices = [
            np.searchsorted(offsets, end) - 1 for offsets in ancestor_offsets
        ]
        ancestor_tags = [
            _START_TAG.match(content, offsets[i])
            for offsets, i in zip(ancestor_offsets, ancestor_indices)
        ]
        suffix = b"".join(b"</%s>" % tag[1] for tag in reversed(ancestor_tags))
        yield prior_counts | {"file_bytes": prefix + content[start:end] + suffix}
        prefix = content[: ancestor_offsets[0][0]] + b"".join(
            tag[0] for tag in ancestor_tags
        )
        start = end
        prior_counts = {
            "sections_before": list(
                Counter(
                    map(bytes.decode, section_names[: ancestor_indices[-1]])
                ).items()
            ),
            "records_before": record_index
            - int(np.searchsorted(record_offsets, ancestor_tags[-1].start())),
            "positions_before": record_index,
        }
    yield prior_counts | {"file_bytes": prefix + content[start:]}


def _find_start_tag_offsets(content: bytes, depth: int) -> list[np.ndarray]:
    """Return the byte offsets of the start tags at each level from the root down to ``depth``."""
    masked_content = _NON_ELEMENT_MARKUP.sub(
        lambda match: b" " * len(match[0]), content
    )
    byte_values = np.frombuffer(masked_content, np.uint8)
    tag_offsets = np.flatnonzero(byte_values[:-1] == ord("<"))
    depth_deltas = np.where(byte_values[tag_offsets + 1] == ord("/"), -1, 1)
    depth_deltas[
        np.searchsorted(
            tag_offsets,
            [match.start() for match in _EMPTY_TAG.finditer(masked_content)],
        )
    ] = 0
    levels = np.cumsum(depth_deltas) - depth_deltas
    return [
        tag_offsets[(depth_deltas >= 0) & (levels == level)]
        for level in range(depth + 1)
    ]
