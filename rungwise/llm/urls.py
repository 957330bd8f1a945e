"""URL canonicalization for matching captures of the same page."""

import re
import string

# Captures the scheme, host, port, path and query of an absolute URL. Skips userinfo and fragment.
_URL = re.compile(
    r"([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]+):?([^/?#]*)([^?#]*)\??([^#]*)"
)
_DEFAULT_PORTS = {"http": "80", "https": "443"}
# Query parameters used only for referral tracking.
_TRACKING = re.compile(r"(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)", re.IGNORECASE)
_ESCAPE = re.compile("%([0-9A-Fa-f]{2})")
_UNRESERVED = string.ascii_letters + string.digits + "-._~"


def _normalise_escape(escape: re.Match) -> str:
    character = chr(int(escape[1], 16))
    return character if character in _UNRESERVED else escape[0].upper()


def _remove_dot_segments(path: str) -> str:
    segments = []
    for segment in (path + "/" * path.endswith(("/.", "/.."))).split("/")[1:]:
        if segment == "..":
            del segments[-1:]
        elif segment != ".":
            segments.append(segment)
    return "/" + "/".join(segments)


def canonical_url(url: str | None) -> str | None:
    """Return the canonical form of an absolute URL, or None for any other input.

    Lowercases the scheme and host, normalises percent-encoding and dot segments per RFC 3986, and
    sorts query parameters. Removes the userinfo, default port, fragment and tracking parameters.
    """
    parts = _URL.match((url or "").strip())
    if parts is None:
        return None
    scheme = parts[1].lower()
    host = parts[2].lower().rstrip(".")
    port = parts[3]
    if port not in ("", _DEFAULT_PORTS.get(scheme)):
        host = f"{host}:{port}"
    path, query = (_ESCAPE.sub(_normalise_escape, part) for part in parts.group(4, 5))
    query = "&".join(
        sorted(p for p in query.split("&") if p and not _TRACKING.match(p))
    )
    return f"{scheme}://{host}{_remove_dot_segments(path)}{query and '?'}{query}"
