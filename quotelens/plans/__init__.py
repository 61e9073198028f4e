"""The analyses, as DataFrame-to-DataFrame functions over cleaned quotes, lines or the register."""
