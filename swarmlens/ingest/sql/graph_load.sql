SELECT src, dst, weight FROM valid_lines
