"""Standard sentences by which works state their licence, by family."""

NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "This project is released under the Apache 2.0 license.",
        "Released under Apache 2.0.",
    ],
    "bsd": [
        "Use of this source code is governed by a BSD-style license.",
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
    ],
    "creative commons": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
        "Licensed under CC BY-SA 4.0.",
        "Licensed under CC BY-NC 4.0.",
        "Creative Commons Attribution 4.0 International",
        "CC0 1.0 Universal",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
        "Released under the GNU General Public License, version 2.",
        "Licensed under the GNU Lesser General Public License.",
        "Released under the GNU LGPL, version 2.1.",
        "Distributed under GPLv3.",
        "Distributed under GPLv2.",
    ],
    "mit": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
        "The software is provided \"as is\", without warranty of any kind, express or implied, including but not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement.",
    ],
    "mozilla": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Released under the Mozilla Public License 2.0.",
    ],
}

# Sentences that speak of licences and rights without naming one of the families.
OTHER = [
    "All rights reserved.",
    "Licensed under a proprietary license.",
    "Released under the terms of the company license agreement, version 2.",
    "This work is licensed to the customer under a commercial license.",
    "A valid driving license is required.",
    "The software is licensed, not sold.",
    "See the license file for the terms that apply to this work.",
    "Permission is required before any use of this file.",
]
