"""Text templates for license detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A license text and its label. A span matches if its word-level edit similarity is at least ``min_percent``."""

    label: str
    text: str
    min_percent: int = 80


# Short phrases that require an exact word-level match.
PHRASE_TEMPLATES = (
    LicenseTemplate("cc-by", "cc by", 100),
    LicenseTemplate("gpl", "general public license", 100),
    LicenseTemplate("reserved", "all rights reserved", 100),
)

# One-line license statements and the standard notices that the licenses ask users to include.
NOTICE_TEMPLATES = (
    LicenseTemplate("mit", "under the MIT License", 100),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software",
    ),
    LicenseTemplate("apache-2.0", "Apache License, Version 2.0", 100),
    LicenseTemplate(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    LicenseTemplate("gpl-2.0", "GNU General Public License, version 2", 100),
    LicenseTemplate("gpl-3.0", "GNU General Public License, version 3", 100),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    LicenseTemplate("lgpl", "GNU Lesser General Public License", 100),
    LicenseTemplate("agpl", "GNU Affero General Public License", 100),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate("cc0", "CC0 1.0 Universal", 100),
    LicenseTemplate("cc-by", "Creative Commons Attribution", 100),
    LicenseTemplate("cc-by-nc", "CC BY-NC", 100),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial", 100),
    LicenseTemplate("cc-by-nd", "CC BY-ND", 100),
    LicenseTemplate("cc-by-nd", "Creative Commons Attribution-NoDerivatives", 100),
    LicenseTemplate("cc-by-sa", "CC BY-SA", 100),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike", 100),
)
