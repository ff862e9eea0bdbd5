SELECT file, line_no, label, features FROM assembled
