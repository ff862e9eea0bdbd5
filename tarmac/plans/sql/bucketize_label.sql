SELECT file, line_no, depdelay, label FROM labelled
