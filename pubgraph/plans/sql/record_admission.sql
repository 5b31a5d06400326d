SELECT seq, doi, admitted, attachable FROM admission
