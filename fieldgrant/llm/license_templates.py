"""Notice templates used to detect common licenses."""

import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

# Notices with at most this many words are treated as license names and must match in full.
MAX_NAME_WORDS = 8

# In longer notices, these phrases distinguish a license from its other versions and variants.
KEY_PHRASE_PATTERN = re.compile(
    r"GNU (?:\w+ )?General Public License|(?:[Vv]ersion|v\.) \d+(?:\.\d+)?"
    r"|endorse or promote|granted, provided that"
)

# GNU license family -> version -> qualifier used in the license name.
GNU_VERSIONS = {
    "GPL": {"1.0": "", "2.0": "", "3.0": ""},
    "LGPL": {"2.0": "Library ", "2.1": "Lesser ", "3.0": "Lesser "},
    "AGPL": {"3.0": "Affero "},
}

CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _build_gnu_notices(family: str, version: str, qualifier: str) -> tuple[str, ...]:
    name = f"GNU {qualifier}General Public License"
    short_version = version.removesuffix(".0")
    header = (
        f"free software: you can redistribute it and/or modify it under the terms of the {name} as "
        f"published by the Free Software Foundation, either version {short_version} of the License, or "
        "(at your option) any later version."
    )
    titles = (name, family, f"{qualifier}GPL")
    aliases = [
        f"{title}, version {number}"
        for title in titles
        for number in (short_version, version)
    ]
    aliases += [
        f"{title} v{number}" for title in titles for number in (short_version, version)
    ]
    aliases += [
        f"{title}{suffix}"
        for title in titles[1:]
        for suffix in (f"v{short_version}", f"-{version}")
    ]
    return header, *dict.fromkeys(aliases)


def _build_creative_commons_notices(
    code: str, terms: str, version: str
) -> tuple[str, ...]:
    versioned_terms = (
        terms if version == "4.0" else terms.replace("NoDerivatives", "NoDerivs")
    )
    return f"CC {code} {version}", f"Creative Commons {versioned_terms} {version}"


def _build_versioned_notices(name: str, code: str, version: str) -> tuple[str, ...]:
    separators = (", Version ", " ", " v")
    return (
        *(f"{name}{separator}{version}" for separator in separators),
        f"{code}-{version}",
    )


_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without
    modification, are permitted provided that the following conditions are met: 1. Redistributions
    of source code must retain the above copyright notice, this list of conditions and the following
    disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials
    provided with the distribution."""

# Maps each SPDX identifier to the license's common short notices and standard opening or header.
NOTICES = {
    "MIT": (
        "under the MIT License",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
        "MIT License",
    ),
    "MIT-0": ("MIT No Attribution",),
    "Apache-1.1": _build_versioned_notices("Apache Software License", "Apache", "1.1"),
    "Apache-2.0": (
        *_build_versioned_notices("Apache License", "Apache", "2.0"),
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    ),
    "BSD-2-Clause": ("BSD 2-Clause License", _BSD_TWO_CLAUSES),
    "BSD-3-Clause": (
        "BSD 3-Clause License",
        f"""{_BSD_TWO_CLAUSES} 3. Neither the name of the copyright holder nor the names of its
        contributors may be used to endorse or promote products derived from this software without
        specific prior written permission.""",
    ),
    "ISC": (
        "under the ISC License",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
        "ISC License",
    ),
    "EPL-1.0": _build_versioned_notices("Eclipse Public License", "EPL", "1.0"),
    "EPL-2.0": _build_versioned_notices("Eclipse Public License", "EPL", "2.0"),
    "MPL-1.1": _build_versioned_notices("Mozilla Public License", "MPL", "1.1"),
    "MPL-2.0": (
        *_build_versioned_notices("Mozilla Public License", "MPL", "2.0"),
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    **{
        f"{family}-{version}": _build_gnu_notices(family, version, qualifier)
        for family, versions in GNU_VERSIONS.items()
        for version, qualifier in versions.items()
    },
    **{
        f"CC-{code}-{version}": _build_creative_commons_notices(code, terms, version)
        for code, terms in CREATIVE_COMMONS_TERMS.items()
        for version in CREATIVE_COMMONS_VERSIONS
    },
    "CC0-1.0": ("CC0 1.0 Universal",),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    "LicenseRef-All-Rights-Reserved": ("All rights reserved",),
}


def build_standard_templates(spark: SparkSession) -> DataFrame:
    """Return `NOTICES` and each license's SPDX tag as rows of `license`, `text` and `required`."""
    rows = [
        {"license": spdx_id, "text": text, "required": _extract_required_phrases(text)}
        for spdx_id, texts in NOTICES.items()
        for text in (*texts, f"SPDX-License-Identifier: {spdx_id}")
    ]
    schema = "array<struct<license string, text string, required array<string>>>"
    parsed = from_json(lit(json.dumps(rows)), schema)
    return spark.range(0, 1, numPartitions=1).select(inline(parsed))


def _extract_required_phrases(notice: str) -> list[str]:
    words = notice.split()
    return (
        [notice]
        if len(words) <= MAX_NAME_WORDS
        else KEY_PHRASE_PATTERN.findall(" ".join(words))
    )
