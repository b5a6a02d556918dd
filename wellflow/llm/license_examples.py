"""Short licence notices by family, and sentences that only sound like one."""

NOTICES = {
    "apache-2.0": [
        "License: Apache-2.0",
        "License: Apache License 2.0",
        "Apache licensed",
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "This project is released under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0"],
    "mit": [
        "License: MIT",
        "License: MIT License",
        "MIT licensed",
        "Released under the MIT License.",
        "This software is distributed under the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "SPDX-License-Identifier: MIT"],
    "gpl": [
        "License: GPLv3",
        "License: GPLv2",
        "License: GPL-3.0",
        "License: GPL-2.0-or-later",
        "GPL licensed",
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "Released under the GNU General Public License, version 2 or later.",
        "Released under GPL v3.",
        "Available under the GPL, version 2.",
        "SPDX-License-Identifier: GPL-3.0-only"],
    "lgpl": [
        "License: LGPLv3",
        "License: LGPL-2.1",
        "License: LGPL-3.0-or-later",
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "Distributed under the terms of the GNU Lesser General Public License.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
        "SPDX-License-Identifier: LGPL-2.1-or-later"],
    "agpl": [
        "License: AGPLv3",
        "License: AGPL-3.0",
        "License: AGPL-3.0-or-later",
        "Licensed under the GNU Affero General Public License, version 3.",
        "Released under the terms of the GNU Affero General Public License.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
        "SPDX-License-Identifier: AGPL-3.0-only"],
    "bsd": [
        "License: BSD-3-Clause",
        "License: BSD-2-Clause",
        "License: BSD",
        "BSD licensed",
        "Released under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "SPDX-License-Identifier: BSD-3-Clause"],
    "mpl-2.0": [
        "License: MPL-2.0",
        "License: MPL 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
        "SPDX-License-Identifier: MPL-2.0"],
    "cc-by": [
        "License: CC-BY-4.0",
        "License: CC BY 4.0",
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Text available under the Creative Commons Attribution License."],
    "cc-by-sa": [
        "License: CC-BY-SA-4.0",
        "License: CC BY-SA 4.0",
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Text available under the Creative Commons Attribution-ShareAlike License."],
    "cc-by-nc": [
        "License: CC-BY-NC-4.0",
        "License: CC BY-NC 4.0",
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Images available under the Creative Commons Attribution-NonCommercial License."],
    "public-domain": [
        "License: CC0-1.0",
        "License: Unlicense",
        "License: public domain",
        "This work has been dedicated to the public domain under CC0 1.0 Universal.",
        "This is free and unencumbered software released into the public domain.",
        "Released into the public domain under the CC0 dedication."],
    "proprietary": [
        "License: proprietary",
        "License: all rights reserved",
        "Copyright 2020 by the author. All rights reserved.",
        "All rights reserved.",
        "All rights reserved. No part of this publication may be reproduced without permission.",
        "This software is proprietary and confidential; unauthorized copying is prohibited."],
    "unknown": [
        "License: see the office",
        "License: none",
        "License number 3 expired in May.",
        "Mit dieser Lizenz darf er fahren.",
        "The license was issued with a clause on noise.",
        "She studied at MIT and has a pilot license.",
        "The driver had no valid license, version or copy.",
        "He lost his driving license last year.",
        "The license of the bar was not renewed by the city.",
        "A license fee is charged for each television.",
        "You need written permission to enter the building.",
        "Released under the terms of our own license.",
        "Licensed under the terms agreed with the customer.",
        "This work is licensed; ask the office for the terms.",
        "The copyright office opens at nine.",
        "The warranty covers parts and labour for two years.",
        "Fishing without a license is an offence.",
        "The general public was invited to the library.",
        "Students at MIT published the version in common use.",
        "The Apache helicopter returned to its base."],
}
