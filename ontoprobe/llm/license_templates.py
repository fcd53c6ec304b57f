"""Text templates matched by the license scan."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A labeled license text. A span matches if it scores at least ``min_score``; 1 requires an exact phrase match."""

    label: str
    text: str
    min_score: float = 1.0


# Phrases that flag a document wherever they appear.
BASE_PHRASES = (
    LicenseTemplate("cc-by", "CC BY"),
    LicenseTemplate("gpl", "General Public License"),
    LicenseTemplate("reserved", "All rights reserved"),
)

# Common license names.
LICENSE_NAMES = (
    LicenseTemplate("agpl", "Affero General Public License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("bsd", "BSD License"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("lgpl", "Lesser General Public License"),
    LicenseTemplate("mit", "MIT License"),
    LicenseTemplate("mpl", "Mozilla Public License"),
)

# Opening words of standard license notices, fuzzy-matched because they are often slightly reworded.
NOTICES = tuple(
    LicenseTemplate(label, text, min_score=0.7)
    for label, text in {
        "apache": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except '
        "in compliance with the License.",
        "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
        "creative-commons": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation",
        "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted",
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "unlicense": "This is free and unencumbered software released into the public domain.",
    }.items()
)

TEMPLATES = BASE_PHRASES + LICENSE_NAMES + NOTICES
