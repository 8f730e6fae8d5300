"""Parse an RFC 822 message into its leaf MIME parts.

Bodies are split on MIME boundaries as whole byte ranges, which is several times faster than the
standard library's line-by-line parser. This matters because it is the hottest Python path in a run.
"""

from __future__ import annotations

import binascii
import re
from collections.abc import Iterator
from contextlib import suppress
from email.utils import collapse_rfc2231_value, decode_params, unquote
from itertools import groupby

TEXT_TYPES = ("text/plain", "text/html")
ATTACHED_MESSAGE_TYPES = ("message/rfc822", "message/global")

_HEADER_BLOCK = re.compile(rb"((?:(?:[!-9;-~]*+:|[ \t]|From ).*+\n?)*+)(?:\r?\n)?")
_CONTENT_HEADER = re.compile(
    r"\n(?i:content-(type|disposition|transfer-encoding)):(.*(?:\n[ \t].*)*)"
)
_PARAMETER = re.compile(r';\s*([^\s=;]+)\s*=\s*("(?:[^"\\]++|\\.)*+"|[^;]*)')
_ENCODED_WORD = re.compile(r"=\?([^?*\s]+)(?:\*[^?\s]*)?\?([bBqQ])\?([^?]*)\?=")
_ENCODED_WORD_SEQUENCE = re.compile(
    rf"{_ENCODED_WORD.pattern}(?:\s*{_ENCODED_WORD.pattern})*"
)


def decode_encoded_words(value: str) -> str:
    """Decode the RFC 2047 encoded words in a header. A multibyte character may span two adjacent words."""

    def decode_word(encoding: str, text: str) -> bytes:
        data = text.encode()
        return (
            _decode_base64(data)
            if encoding in "bB"
            else binascii.a2b_qp(data, header=True)
        )

    def decode_sequence(match: re.Match) -> str:
        by_charset = groupby(
            _ENCODED_WORD.findall(match[0]), key=lambda word: word[0].lower()
        )
        return "".join(
            _decode_text(b"".join(decode_word(*word[1:]) for word in words), charset)
            for charset, words in by_charset
        )

    return _ENCODED_WORD_SEQUENCE.sub(decode_sequence, value)


def leaves(raw_message: bytes) -> Iterator[dict]:
    """Yield the leaf parts depth-first, descending into multiparts and attached messages.

    ``in_alternative`` marks the leaves under the message's first ``multipart/alternative``. A
    multipart whose boundary never occurs is kept as a leaf to avoid data loss.
    """
    stack = [(raw_message, False)]
    alternative_seen = False
    part_no = 0
    while stack:
        entity, in_alternative = stack.pop()
        headers, body = _split_entity(entity)
        content_type = _header_main_value(headers.get("type", ""))
        if content_type.count("/") != 1:
            content_type = "text/plain"
        if content_type == "multipart/alternative" and not alternative_seen:
            alternative_seen = in_alternative = True
        if content_type.startswith("multipart/") and (
            parts := _split_multipart(body, headers)
        ):
            stack.extend((part, in_alternative) for part in reversed(parts))
            continue
        content = _decode_transfer_encoding(body, headers)
        if content_type in ATTACHED_MESSAGE_TYPES:
            stack.append((content, in_alternative))
            continue
        is_text = content_type in TEXT_TYPES
        yield {
            "part_no": part_no,
            "content_type": content_type,
            "disposition": (
                _header_main_value(headers["disposition"])
                if "disposition" in headers
                else None
            ),
            "file_name": _get_file_name(headers),
            "in_alternative": in_alternative,
            "size_bytes": len(content),
            "content": content,
            "body_text": (
                _decode_text(content, _get_header_parameter(headers, "charset"))
                if is_text
                else None
            ),
        }
        part_no += 1


def _split_entity(entity: bytes) -> tuple[dict[str, str], bytes]:
    """Split an entity into its unfolded ``Content-*`` headers (first occurrence of each) and its body."""
    header_match = _HEADER_BLOCK.match(entity)
    header_pairs = _CONTENT_HEADER.findall(
        "\n" + header_match[1].decode(errors="replace").replace("\r\n", "\n")
    )
    headers = {
        name.lower(): value.replace("\n", "") for name, value in reversed(header_pairs)
    }
    return headers, entity[header_match.end() :]


def _header_main_value(header: str) -> str:
    return header.partition(";")[0].strip().lower()


def _split_multipart(body: bytes, headers: dict[str, str]) -> list[bytes]:
    boundary = _get_header_parameter(headers, "boundary")
    if not boundary:
        return []
    delimiter = b"\n--" + boundary.rstrip().encode()
    parts: list[list[bytes]] = []
    for segment in (b"\n" + body).split(delimiter)[1:]:
        rest_of_line, _, part = segment.partition(b"\n")
        boundary_suffix = rest_of_line.rstrip()
        if boundary_suffix == b"--":
            break
        if not boundary_suffix:
            parts.append([part])
        elif parts:
            parts[-1].append(segment)
    else:
        if parts:
            parts[-1][-1] = parts[-1][-1].removesuffix(b"\n")
    return [delimiter.join(segments).removesuffix(b"\r") for segments in parts]


def _get_header_parameter(
    headers: dict[str, str], name: str, header: str = "type"
) -> str | None:
    """Return an unquoted header parameter, preferring its RFC 2231 form over the plain fallback."""
    params = [
        (key.lower(), value.strip())
        for key, value in _PARAMETER.findall(headers.get(header, ""))
    ]
    if sections := [param for param in params if param[0].startswith(f"{name}*")]:
        with suppress(TypeError, ValueError):
            value = decode_params([("", ""), *sections])[1][1]
            return _decode_text(unquote(collapse_rfc2231_value(value)).encode()) or None
    return next((unquote(value) or None for key, value in params if key == name), None)


def _get_file_name(headers: dict[str, str]) -> str | None:
    name = _get_header_parameter(
        headers, "filename", "disposition"
    ) or _get_header_parameter(headers, "name")
    return name and decode_encoded_words(name)


def _decode_transfer_encoding(body: bytes, headers: dict[str, str]) -> bytes:
    encoding = _header_main_value(headers.get("transfer-encoding", ""))
    if encoding == "base64":
        return _decode_base64(body)
    return binascii.a2b_qp(body) if encoding == "quoted-printable" else body


def _decode_base64(data: bytes) -> bytes:
    """Decode base64, recovering all complete bytes if the input is truncated."""
    try:
        return binascii.a2b_base64(data + b"==")
    except binascii.Error:
        return binascii.a2b_base64(re.sub(rb"[^A-Za-z0-9+/]", b"", data)[:-1])


def _decode_text(data: bytes, charset: str | None = None) -> str:
    """Decode bytes using ``charset``, falling back to UTF-8 if it is unknown or produces invalid Unicode."""
    try:
        return data.decode(charset or "utf-8", "replace").encode().decode()
    except (LookupError, ValueError):
        return data.decode("utf-8", "replace")
