"""Precomputed ``canonical_digest`` values for licences whose published text is too long to embed.

These values depend on the canonical form. If it changes, regenerate them by running ``scan_licenses`` on the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

# SHA-256 of the full canonical text, keyed by SPDX identifier. Licences with a "how to apply" appendix have two more
# digests: the text up to and including the line "END OF TERMS AND CONDITIONS", and the text before that line.
DIGESTS = {
    "Apache-2.0": [
        "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2",
        "e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa",
        "4a5c997f699d48a9d5d896407c9483ff173d598244ff0c434b9d500b0a6e23c1",
    ],
    "Artistic-1.0-Perl": [
        "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c"
    ],
    "CC0-1.0": ["6732d34039e50913eef13669b48f1056c8ed6b225729fe13c773598b482b55ea"],
    "GFDL-1.2": ["addb910c36e51ff5cf47135e4af33f21e95f6538f8d458c6b53548c348146663"],
    "GFDL-1.3": ["1c69351d70f093fb02eadb6f1093f8d31d33bca853fac3a726baccb111c2fc47"],
    "GPL-1.0": [
        "8d7b6513ec44fe18503ceaeebd256daabb73f38e97cbff7b4820175996051597",
        "b22d0014afa3d8206ec00cbd7a0f9e8e23f9791a5f46503216030214cb375911",
        "ac75feb5a9de76b37b1837142552adec4ab94813e23b2356424b64fadd4e548d",
    ],
    "GPL-2.0": [
        "8e82fba5a143a26bc28aa8637f3d6d50d4e1a5f2148954b0cd670a0b2e1632ae",
        "f7eff6292492707fab3a3277d4686cf29741010e825652bc6290276be5f88017",
        "fb96b86006f6d79efd8f38a911265e2de1ea25b1493cb02fdd9439f51f3c58ce",
    ],
    "GPL-3.0": [
        "800cfcd71db94a024c530fd7e1c075b5d7f72f948e8016b6704ec6c1572235fe",
        "de75234636f38f1278e1f4c1f0f736eadb7176ac0ff657cc3c7e2fe41247e9f3",
        "57b063bdb3e07b4237963dd03341fda0fe829b2fdff8eeafadcadfab50439328",
    ],
    "LGPL-2.0": [
        "e43923c76919f9b75b46bcc51c06a20dee05448dcf544403007b9fcfb282e09f",
        "8e47f47c0d29da672548a42b493f9daa7feda94b5e786242cf6886d175bd5674",
        "feb3c60773e0226adb30cc608bf465e4ac145a5a100bccf45efde6aedd90ea48",
    ],
    "LGPL-2.1": [
        "4e1e3e9cd73c69530de9be8b40e9c7cd22f65a2c41687179891e336be3b83495",
        "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9",
        "0ec5ba3eab68c067edf446da812751954f31ff047b880d2916dc422818f47123",
    ],
    "LGPL-3.0": ["a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98"],
    "MPL-1.1": ["c202efd34f0ebad544d7f6488dd4d2419fb80f218fc3004e2f80f2976442138c"],
    "MPL-2.0": ["8634c42508452655a2ebcde0805ce2f94498dba6c0d3d4c998a10575633b395d"],
}
# These families' texts don't say whether later versions apply, so each maps to both "-only" and "-or-later".
OPEN_ENDED_FAMILIES = ("GFDL", "GPL", "LGPL")


def known_digests() -> Iterator[tuple[str, str]]:
    """Yield all built-in ``(license_id, digest)`` pairs."""
    for license_id, digests in DIGESTS.items():
        suffixes = (
            ("-only", "-or-later")
            if license_id.startswith(OPEN_ENDED_FAMILIES)
            else ("",)
        )
        yield from (
            (license_id + suffix, digest) for suffix in suffixes for digest in digests
        )
