-- The warehouse table as bulk-load lines: values joined by U+0001, NULL as \N.
SELECT pid, pno, concat_ws(chr(1), coalesce("pid", '\N'), coalesce("pno", '\N'), coalesce("tic", '\N'), coalesce("tie", '\N'), coalesce("tio", '\N'), coalesce("ano", '\N'), coalesce("ad", '\N'), coalesce("pd", '\N'), coalesce("pk", '\N'), coalesce("apo", '\N'), coalesce("ape", '\N'), coalesce("apc", '\N'), coalesce("ipc", '\N'), coalesce("lc", '\N'), coalesce("vu", '\N'), coalesce("abso", '\N'), coalesce("abse", '\N'), coalesce("absc", '\N'), coalesce("IMGTITLE", '\N'), coalesce("IMGNAME", '\N'), coalesce("lssc", '\N'), coalesce("lsscn", '\N'), coalesce("pdt", '\N'), coalesce("debec", '\N'), coalesce("debeo", '\N'), coalesce("debee", '\N'), coalesce("IMGO", '\N'), coalesce("pdfexist", '\N'), coalesce("ans", '\N'), coalesce("pns", '\N'), coalesce("sfpns", '\N'), coalesce("imglisttitle", '\N'), coalesce("imglistname", '\N'), coalesce("inc", '\N'), coalesce("ine", '\N'), coalesce("ino", '\N'), coalesce("agc", '\N'), coalesce("age", '\N'), coalesce("ago", '\N'), coalesce("asc", '\N'), coalesce("ase", '\N'), coalesce("aso", '\N'), coalesce("exc", '\N'), coalesce("exe", '\N'), coalesce("exo", '\N'), coalesce("crc", '\N'), coalesce("cre", '\N'), coalesce("cro", '\N'), coalesce("cri", '\N'), coalesce("tcc", '\N'), coalesce("pcc", '\N'), coalesce("ppc", '\N'), coalesce("pinc", '\N'), coalesce("plic", '\N'), coalesce("depc", '\N'), coalesce("pct", '\N'), coalesce("ap1ado", '\N'), coalesce("apac", '\N'), coalesce("as1ado", '\N'), coalesce("rd", '\N'), coalesce("aspo", '\N'), coalesce("asp1ado", '\N'), coalesce("aspac", '\N'), coalesce("cln", '\N'), coalesce("lsbcn", '\N'), coalesce("highpat", '\N'), coalesce("citnto", '\N'), coalesce("awgdo", '\N'), coalesce("awto", '\N'), coalesce("awyo", '\N')) AS line
FROM ods_patent
WHERE NOT (coalesce(contains("pid", chr(1)) OR contains("pid", chr(2)) OR "pid" = '\N', false) OR coalesce(contains("pno", chr(1)) OR contains("pno", chr(2)) OR "pno" = '\N', false) OR coalesce(contains("tic", chr(1)) OR contains("tic", chr(2)) OR "tic" = '\N', false) OR coalesce(contains("tie", chr(1)) OR contains("tie", chr(2)) OR "tie" = '\N', false) OR coalesce(contains("tio", chr(1)) OR contains("tio", chr(2)) OR "tio" = '\N', false) OR coalesce(contains("ano", chr(1)) OR contains("ano", chr(2)) OR "ano" = '\N', false) OR coalesce(contains("ad", chr(1)) OR contains("ad", chr(2)) OR "ad" = '\N', false) OR coalesce(contains("pd", chr(1)) OR contains("pd", chr(2)) OR "pd" = '\N', false) OR coalesce(contains("pk", chr(1)) OR contains("pk", chr(2)) OR "pk" = '\N', false) OR coalesce(contains("apo", chr(1)) OR contains("apo", chr(2)) OR "apo" = '\N', false) OR coalesce(contains("ape", chr(1)) OR contains("ape", chr(2)) OR "ape" = '\N', false) OR coalesce(contains("apc", chr(1)) OR contains("apc", chr(2)) OR "apc" = '\N', false) OR coalesce(contains("ipc", chr(1)) OR contains("ipc", chr(2)) OR "ipc" = '\N', false) OR coalesce(contains("lc", chr(1)) OR contains("lc", chr(2)) OR "lc" = '\N', false) OR coalesce(contains("vu", chr(1)) OR contains("vu", chr(2)) OR "vu" = '\N', false) OR coalesce(contains("abso", chr(1)) OR contains("abso", chr(2)) OR "abso" = '\N', false) OR coalesce(contains("abse", chr(1)) OR contains("abse", chr(2)) OR "abse" = '\N', false) OR coalesce(contains("absc", chr(1)) OR contains("absc", chr(2)) OR "absc" = '\N', false) OR coalesce(contains("IMGTITLE", chr(1)) OR contains("IMGTITLE", chr(2)) OR "IMGTITLE" = '\N', false) OR coalesce(contains("IMGNAME", chr(1)) OR contains("IMGNAME", chr(2)) OR "IMGNAME" = '\N', false) OR coalesce(contains("lssc", chr(1)) OR contains("lssc", chr(2)) OR "lssc" = '\N', false) OR coalesce(contains("lsscn", chr(1)) OR contains("lsscn", chr(2)) OR "lsscn" = '\N', false) OR coalesce(contains("pdt", chr(1)) OR contains("pdt", chr(2)) OR "pdt" = '\N', false) OR coalesce(contains("debec", chr(1)) OR contains("debec", chr(2)) OR "debec" = '\N', false) OR coalesce(contains("debeo", chr(1)) OR contains("debeo", chr(2)) OR "debeo" = '\N', false) OR coalesce(contains("debee", chr(1)) OR contains("debee", chr(2)) OR "debee" = '\N', false) OR coalesce(contains("IMGO", chr(1)) OR contains("IMGO", chr(2)) OR "IMGO" = '\N', false) OR coalesce(contains("pdfexist", chr(1)) OR contains("pdfexist", chr(2)) OR "pdfexist" = '\N', false) OR coalesce(contains("ans", chr(1)) OR contains("ans", chr(2)) OR "ans" = '\N', false) OR coalesce(contains("pns", chr(1)) OR contains("pns", chr(2)) OR "pns" = '\N', false) OR coalesce(contains("sfpns", chr(1)) OR contains("sfpns", chr(2)) OR "sfpns" = '\N', false) OR coalesce(contains("imglisttitle", chr(1)) OR contains("imglisttitle", chr(2)) OR "imglisttitle" = '\N', false) OR coalesce(contains("imglistname", chr(1)) OR contains("imglistname", chr(2)) OR "imglistname" = '\N', false) OR coalesce(contains("inc", chr(1)) OR contains("inc", chr(2)) OR "inc" = '\N', false) OR coalesce(contains("ine", chr(1)) OR contains("ine", chr(2)) OR "ine" = '\N', false) OR coalesce(contains("ino", chr(1)) OR contains("ino", chr(2)) OR "ino" = '\N', false) OR coalesce(contains("agc", chr(1)) OR contains("agc", chr(2)) OR "agc" = '\N', false) OR coalesce(contains("age", chr(1)) OR contains("age", chr(2)) OR "age" = '\N', false) OR coalesce(contains("ago", chr(1)) OR contains("ago", chr(2)) OR "ago" = '\N', false) OR coalesce(contains("asc", chr(1)) OR contains("asc", chr(2)) OR "asc" = '\N', false) OR coalesce(contains("ase", chr(1)) OR contains("ase", chr(2)) OR "ase" = '\N', false) OR coalesce(contains("aso", chr(1)) OR contains("aso", chr(2)) OR "aso" = '\N', false) OR coalesce(contains("exc", chr(1)) OR contains("exc", chr(2)) OR "exc" = '\N', false) OR coalesce(contains("exe", chr(1)) OR contains("exe", chr(2)) OR "exe" = '\N', false) OR coalesce(contains("exo", chr(1)) OR contains("exo", chr(2)) OR "exo" = '\N', false) OR coalesce(contains("crc", chr(1)) OR contains("crc", chr(2)) OR "crc" = '\N', false) OR coalesce(contains("cre", chr(1)) OR contains("cre", chr(2)) OR "cre" = '\N', false) OR coalesce(contains("cro", chr(1)) OR contains("cro", chr(2)) OR "cro" = '\N', false) OR coalesce(contains("cri", chr(1)) OR contains("cri", chr(2)) OR "cri" = '\N', false) OR coalesce(contains("tcc", chr(1)) OR contains("tcc", chr(2)) OR "tcc" = '\N', false) OR coalesce(contains("pcc", chr(1)) OR contains("pcc", chr(2)) OR "pcc" = '\N', false) OR coalesce(contains("ppc", chr(1)) OR contains("ppc", chr(2)) OR "ppc" = '\N', false) OR coalesce(contains("pinc", chr(1)) OR contains("pinc", chr(2)) OR "pinc" = '\N', false) OR coalesce(contains("plic", chr(1)) OR contains("plic", chr(2)) OR "plic" = '\N', false) OR coalesce(contains("depc", chr(1)) OR contains("depc", chr(2)) OR "depc" = '\N', false) OR coalesce(contains("pct", chr(1)) OR contains("pct", chr(2)) OR "pct" = '\N', false) OR coalesce(contains("ap1ado", chr(1)) OR contains("ap1ado", chr(2)) OR "ap1ado" = '\N', false) OR coalesce(contains("apac", chr(1)) OR contains("apac", chr(2)) OR "apac" = '\N', false) OR coalesce(contains("as1ado", chr(1)) OR contains("as1ado", chr(2)) OR "as1ado" = '\N', false) OR coalesce(contains("rd", chr(1)) OR contains("rd", chr(2)) OR "rd" = '\N', false) OR coalesce(contains("aspo", chr(1)) OR contains("aspo", chr(2)) OR "aspo" = '\N', false) OR coalesce(contains("asp1ado", chr(1)) OR contains("asp1ado", chr(2)) OR "asp1ado" = '\N', false) OR coalesce(contains("aspac", chr(1)) OR contains("aspac", chr(2)) OR "aspac" = '\N', false) OR coalesce(contains("cln", chr(1)) OR contains("cln", chr(2)) OR "cln" = '\N', false) OR coalesce(contains("lsbcn", chr(1)) OR contains("lsbcn", chr(2)) OR "lsbcn" = '\N', false) OR coalesce(contains("highpat", chr(1)) OR contains("highpat", chr(2)) OR "highpat" = '\N', false) OR coalesce(contains("citnto", chr(1)) OR contains("citnto", chr(2)) OR "citnto" = '\N', false) OR coalesce(contains("awgdo", chr(1)) OR contains("awgdo", chr(2)) OR "awgdo" = '\N', false) OR coalesce(contains("awto", chr(1)) OR contains("awto", chr(2)) OR "awto" = '\N', false) OR coalesce(contains("awyo", chr(1)) OR contains("awyo", chr(2)) OR "awyo" = '\N', false))
