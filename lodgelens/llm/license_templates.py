"""Default templates for the licence scan."""

from typing import NamedTuple


class Template(NamedTuple):
    """A licence notice of at least two words. Phrases require a word-for-word match."""

    label: str
    text: str
    is_phrase: bool = False


PHRASES = (
    Template("cc-by", "CC BY", is_phrase=True),
    Template("gpl", "General Public License", is_phrase=True),
    Template("reserved", "All rights reserved", is_phrase=True),
)

# The usual one-line statements of common licences, and the openings of their standard notices.
NOTICES = (
    Template("agpl", "under the terms of the GNU Affero General Public License"),
    Template("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    Template("cc-by-4.0", "Creative Commons Attribution 4.0 International"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    Template("gpl-2.0", "General Public License, version 2"),
    Template("gpl-3.0", "General Public License, version 3"),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    Template("lgpl", "under the terms of the GNU Lesser General Public License"),
    Template("mit", "under the MIT License"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    Template("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

TEMPLATES = (*PHRASES, *NOTICES)
